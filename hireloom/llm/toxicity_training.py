"""Train a toxicity lexicon and its logistic scoring model from labelled documents.

Words and stems (prefixes) become candidate terms when most documents containing them are toxic and the association is
unlikely to be chance. Near-duplicates count as one document, so benign words from a heavily duplicated toxic text stay
out of the lexicon. All candidates are evaluated greedily, strongest first, and those that only occur in examples
already covered by other terms are dropped. Each term's edit distance is capped so that fuzzy matching does not pick up
ordinary words from clean documents.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from functools import partial
from math import log

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    explode,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    size,
    when,
)

from hireloom.llm.lexicon import NO_TERM, LexiconAutomaton, Term
from hireloom.llm.near_copies import with_near_duplicate_groups
from hireloom.llm.sampling import bounded_sample
from hireloom.llm.texts import (
    code_points,
    case_folding_table,
    iter_chunks,
    map_texts,
    to_utf8_bytes,
)
from hireloom.llm.toxicity import ToxicityModel, logistic
from hireloom.scratch import stage, stage_with_metric

MAX_EXAMPLES = 12_000

_STEM_LENGTHS = range(3, 9)
# Assumed fraction of a toxic term's documents that are toxic, and the prior odds that a word is a toxic term.
_PURITY, _PRIOR_ODDS = 0.98, 1 / 500
# Toxic-to-clean document ratios: the minimum for a candidate term, and the ratio that gives a weight of 1.
_LEAST_RATIO, _RATIO_OF_UNIT_WEIGHT = 4, 20
_HITS_TO_EXPLAIN = 3
_CANDIDATES_PER_PAGE = 5000
_PLACES_PER_PAGE = 200_000
_NEWTON_STEPS = 50


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[Term] = (),
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    At most ``max_examples`` labels are sampled by id hash. Learned terms are added to ``known_terms``. The lexicon has
    no fixed size limit, but each example contributes at most three terms.

    Labels with a null id or value are ignored, and conflicting labels resolve to toxic. Exact duplicates count once.
    Near-duplicates with the same label also count once, using the union of their words. If either class is missing,
    the model has only the known terms and the default coefficients.
    """
    examples, toxic_fraction = stage_with_metric(
        _sample_examples(documents, labels, max_examples), "examples", avg("toxic")
    )
    if toxic_fraction in (None, 0, 1):
        return ToxicityModel(tuple(known_terms))
    examples = with_near_duplicate_groups(examples, "toxic")
    distinct_words = map_texts(
        lambda: partial(map, partial(_distinct_words, case_folding_table())),
        "array<string>",
        "text",
    )
    occurrences = stage(
        examples.select(
            "example", "group", "toxic", explode(distinct_words).alias("word")
        ),
        "uses",
    )
    group_words = (
        occurrences.select("group", "word", "toxic")
        .distinct()
        .withColumn("clean", 1 - col("toxic"))
    )
    label_sums = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    word_counts, (toxic, clean) = stage_with_metric(
        group_words.groupBy("word").agg(*label_sums), "words", array(*label_sums)
    )
    base_rate = ((toxic or 0) + 1) / ((toxic or 0) + (clean or 0) + 2)
    terms = _select_terms(
        occurrences.filter("toxic = 1").drop("toxic"),
        stage(_candidates(word_counts, base_rate), "candidates"),
    )
    model = ToxicityModel(
        (*known_terms, *_calibrate_edit_distances(word_counts, terms))
    )
    rows = examples.select(model.features("text"), "toxic", "group").collect()
    group_sizes = Counter(row.group for row in rows)
    weighted_rows = sorted(
        (features, toxic, 1 / group_sizes[group]) for features, toxic, group in rows
    )
    features, targets, sample_weights = map(np.array, zip(*weighted_rows, strict=True))
    return ToxicityModel(
        model.terms,
        _fit_logistic_regression(
            features, targets, sample_weights, np.array(model.coefficients)
        ),
    )


def _sample_examples(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    valid_labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .dropna()
        .filter(col("toxic").isin(0, 1))
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = bounded_sample(
        doc_labels, "doc_id", limit, population=valid_labels.count()
    )
    texts = documents.select("doc_id", to_utf8_bytes("text").alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated = texts.groupBy("text").agg(F.max("toxic").alias("toxic"))
    return deduplicated.withColumn("example", monotonically_increasing_id())


def _distinct_words(folding: np.ndarray, text: bytes) -> list[str]:
    folded_chars = folding.take(code_points(text.decode(errors="replace")))
    return list(set(folded_chars.tobytes().decode("utf-32-le").split("\0")) - {""})


def _explode_word_forms(words: DataFrame) -> DataFrame:
    """Explode each ``word`` into one row per ``form``: the full word and its prefixes, which are flagged as ``stem``."""
    exploded = words.withColumn("cut", explode(lit([0, *_STEM_LENGTHS]))).filter(
        col("cut") < length("word")
    )
    is_stem = col("cut") > 0
    return exploded.withColumns(
        {
            "form": when(is_stem, left("word", "cut")).otherwise(col("word")),
            "stem": is_stem,
        }
    )


def _candidates(word_counts: DataFrame, base_rate: float) -> DataFrame:
    """Return words and stems more likely toxic than not, with log-odds (``odds``) and document counts per class."""
    by_form = _explode_word_forms(word_counts).groupBy("form", "stem")
    form_counts = by_form.agg(
        F.sum("toxic").alias("toxic"),
        F.sum("clean").alias("clean"),
        count("*").alias("words"),
    )
    purity = max(_PURITY, (1 + base_rate) / 2)
    toxic_log_ratio = log(purity / base_rate)
    clean_log_ratio = log((1 - purity) / (1 - base_rate))
    log_odds = (
        log(_PRIOR_ODDS)
        + toxic_log_ratio * col("toxic")
        + clean_log_ratio * col("clean")
    )
    is_mostly_toxic = col("toxic") >= _LEAST_RATIO * col("clean")
    candidates = form_counts.filter(
        (log_odds > 0) & is_mostly_toxic & (~col("stem") | (col("words") > 2))
    )
    return candidates.select("form", "stem", "toxic", "clean", log_odds.alias("odds"))


def _select_terms(occurrences: DataFrame, candidates: DataFrame) -> list[Term]:
    """Greedily select candidates, strongest first, that add coverage to more toxic groups than their clean count.

    Candidates are evaluated page by page until none remain. A covered occurrence (a word in an example) stays covered,
    so Spark can prune redundant candidates between pages. The result does not depend on the page size.
    """
    spark = occurrences.sparkSession
    matches = uncovered_matches = stage(
        _explode_word_forms(occurrences).join(candidates, ["form", "stem"]), "places"
    )
    selected_terms = []
    covered_words = defaultdict(set)
    while page := _fetch_top_candidates(uncovered_matches):
        for candidate, candidate_matches in page:
            new_hits = [
                (example, group, word)
                for example, group, word in candidate_matches
                if _can_add_hit(word, covered_words[example])
            ]
            if len({group for _, group, _ in new_hits}) > candidate.clean:
                weight = log(
                    (candidate.toxic + 0.5) / (candidate.clean + 0.5),
                    _RATIO_OF_UNIT_WEIGHT,
                )
                selected_terms.append(Term(candidate.form, weight, 0, candidate.stem))
                for example, _, word in new_hits:
                    covered_words[example].add(word)
        hit_rows = [(example, list(words)) for example, words in covered_words.items()]
        hits = spark.createDataFrame(hit_rows, "example bigint, hits array<string>")
        is_uncovered = isnull("hits") | (
            size("hits") < _HITS_TO_EXPLAIN
        ) & ~array_contains("hits", col("word"))
        uncovered_matches = matches.join(broadcast(hits), "example", "left").filter(
            is_uncovered
        )
    return selected_terms


def _can_add_hit(word: str, hits: set[str]) -> bool:
    return len(hits) < _HITS_TO_EXPLAIN and word not in hits


def _fetch_top_candidates(
    matches: DataFrame,
) -> list[tuple[Row, list[tuple[int, int, str]]]]:
    """Collect a ranked page of candidates with enough support, each with its (example, group, word) matches."""
    support = count_distinct("group").alias("groups"), count("*").alias("places")
    eligible = (
        matches.groupBy("form", "stem", "toxic", "clean", "odds")
        .agg(*support)
        .filter("groups > clean")
    )
    ranked = eligible.orderBy(desc("odds"), "stem", length("form").desc(), "form").take(
        _CANDIDATES_PER_PAGE
    )
    if not ranked:
        return []
    page = next(iter_chunks(ranked, _PLACES_PER_PAGE, lambda row: row.places))
    matches_by_form = {(row.form, row.stem): [] for row in page}
    forms = matches.sparkSession.createDataFrame(
        list(matches_by_form), "form string, stem boolean"
    )
    page_matches = matches.join(broadcast(forms), forms.columns).select(
        "form", "stem", "example", "group", "word"
    )
    for row in page_matches.collect():
        matches_by_form[row[:2]].append(row[2:])
    return list(zip(page, matches_by_form.values(), strict=True))


def _calibrate_edit_distances(word_counts: DataFrame, terms: list[Term]) -> list[Term]:
    """Allow one edit for terms of 5+ letters and two for 9+, unless the fuzzy matches are too common in clean texts."""
    fuzzy_terms = [
        term._replace(edits=min(2, (len(term.word) - 1) // 4)) for term in terms
    ]

    def find_nearest_terms(
        automaton: LexiconAutomaton, words: Iterable[str]
    ) -> list[list[int]]:
        words = list(words)
        offsets = np.cumsum([0, *(len(word) + 1 for word in words)])[:-1]
        return automaton.look_up(
            automaton.symbols.take(code_points(" ".join(words) + " ")), offsets
        ).T.tolist()

    nearest = map_texts(
        lambda: partial(
            find_nearest_terms, LexiconAutomaton(fuzzy_terms, case_folding_table())
        ),
        "array<int>",
        "word",
    )
    fuzzy_matches = word_counts.withColumn("nearest", nearest).filter(
        f"nearest[0] > 0 AND nearest[1] <> {NO_TERM}"
    )
    penalty = F.sum(_LEAST_RATIO * col("clean") - col("toxic")).alias("harm")
    imprecise_matches = fuzzy_matches.groupBy("nearest").agg(penalty).filter("harm > 0")
    for (edits, term_index), _ in imprecise_matches.collect():
        fuzzy_terms[term_index] = fuzzy_terms[term_index]._replace(
            edits=min(fuzzy_terms[term_index].edits, edits - 1)
        )
    return fuzzy_terms


def _fit_logistic_regression(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
) -> tuple[float, ...]:
    """Fit logistic regression by damped Newton steps, regularised towards ``prior`` to avoid overfitting few labels."""
    coefficients = prior
    for _ in range(_NEWTON_STEPS):
        scores = logistic(features @ coefficients)
        gradient = (
            features.T @ (sample_weights * (scores - targets)) + coefficients - prior
        )
        hessian = features.T * (
            sample_weights * scores * (1 - scores)
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / max(1, np.abs(step).max())
    return tuple(coefficients.tolist())
