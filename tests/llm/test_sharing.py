"""Tests for pickling objects by value for executors that do not have this package installed."""

import pickle
import subprocess
import sys

from hireloom.llm.kmeans_tree import KMeansTree
from hireloom.llm.sharing import PickleByValue


def test_pickle_by_value_works_when_package_is_not_importable():
    script = "import pickle, sys; sys.modules['hireloom'] = None;"
    script += "print(*pickle.load(sys.stdin.buffer).best_bin_first(0))"
    payload = pickle.dumps(PickleByValue(KMeansTree({})))
    assert (
        subprocess.check_output([sys.executable, "-c", script], input=payload).strip()
        == b"0"
    )
