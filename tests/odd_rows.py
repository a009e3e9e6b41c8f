"""Small test tables covering many edge cases. All names are synthetic, and file corruption is intentional."""

from datetime import datetime, timedelta
from random import Random

from tests.builders import as_bytes, make_hires_csv

DEPARTMENTS = [
    (1, "Sales"),
    (2, "sales"),
    (3, " Sales  "),
    (4, None),
    (5, None),
    (6, "Légal"),
    (7, "Le\u0301gal"),
    (8, "Sales"),
    (9, "Never hiring"),
    (-(2**40), ""),
]
JOBS = [
    (1, "Analyst"),
    (2, 'Manager, "Senior"'),
    (3, None),
    (4, "ANALYST"),
    (5, "apple picker"),
    (6, "Unused"),
]

NAMES = [
    *(
        "Ana Bo",
        "ana  bo ",
        "ANA BO",
        "Ana Bol",
        "Anna Bo",
        "Ana B",
        "na Bo",
        "Ena Bo",
        "Ana\tBo",
        "Zoë",
        "Zoe",
        "Zo😀",
    ),
    *("a", "b", "ab", "", "  ", "NA", "null", None),
    *('say "hi"', '"', "a,b", "x\ny", "x\r\ny", "c:\\", "\ufeffBom", "#1"),
    *("long " * 300 + "x", "long " * 300 + "y"),
]

DATES = [
    *(
        "2021-01-01T00:00:00Z",
        "2021-03-31T23:59:59.999999",
        "2021-04-01T00:30:00+02:00",
        "2021-12-31T23:30:00-05:00",
    ),
    *(
        "2021-06-30 23:45:00-00:30 ",
        " 2021-07-04",
        "2021-03-14T02:30:00",
        "2021-11-07T01:30:00+05:30",
        "2020-02-29",
    ),
    *("2020-12-31T23:59:59Z", "2022-01-01", "2019-10-01"),
    *("1970-01-01", "1969-12-31T23:59:59.5", "1582-10-10", "2099-12-31"),
    *(
        "2021-02-30",
        "2021-13-01",
        "0000-01-01",
        "2021-01-01T24:00:00",
        "2021-01-01T24:00:00Z",
        "2021-01-01T23:59:60",
    ),
    *(
        "2021",
        "2021-07",
        "2021-7-4",
        "2021-07-04Z",
        "2021-07-04T10:00",
        "2021-07-04T10:00:00.1234567",
        "2021-07-04\n",
    ),
    *(
        "\t2021-07-04",
        "2021-07-04t10:00:00",
        "2021-07-04T10:00:00+0200",
        "２０２１-07-04",
        "TBD",
        "",
        None,
    ),
    *("7/4/2021", "12/31/2021", "31/12/2021", "20210704", "20210230"),
    *("jUL 4, 2021", "Foo 4, 2021", "Jul  4, 2021", " EPOCH "),
]

FILES = {
    "a/departments.csv": "\ufeff1,Sales\r\n2,sales\r\n\r\n \t\r\n3,\r\n4,NA\r\n5\r\n",
    "b/departments.csv": "6,Sales\n7,Lost with its batch\n",
    "c/departments.csv": "7,Lost with its batch\n6,Sales ",
    "d/departments.csv": "1,Taken id\n8,Taken id\n9,Twice\n10,Twice\n",
    "_hidden/.also/jobs.csv.csv": '1,"Manager, ""Senior"""\r2,"two\nlines"x"y\r" 3 ",a"b\\\r4.00,""',
    "x/.csvjobs.csv": "+5,Analyst",
    "copy/jobs.csv": "+5,Analyst",
    "copy/departments.csv": "+5,Analyst",
    "empty/jobs.csv": "",
    "empty too/jobs.csv": "",
    "blank/jobs.csv": "\ufeff \n\t\n",
    "header/jobs.csv": "id,title\n20,Cook\n",
    "latin/jobs.csv": b"21,R\xe9gie\n",
    "open/jobs.csv": '22,a,b\n23,"never closed""\n',
    "wide/jobs.csv": '24,"a,b"\n\n25,a,\n26,a,b,c\n',
    "nulls/jobs.csv": '""\n,\n',
    "Jobs.csv": "30,Wrong case\n",
    "jobs.CSV": "31,Wrong suffix\n",
    "jobs.csv/notes.txt": "not data",
    "h/1/hired_employees.csv": make_hires_csv([*range(1, 1500), 1, *range(1501, 2501)]),
    "h/2/hired_employees.csv": make_hires_csv(range(1001, 3001)),
    "h/3/hired_employees.csv": make_hires_csv([*range(4001, 5001), 3000, 5001]),
    "h/4/hired_employees.csv": make_hires_csv([5001, 5002]),
    "h/5/hired_employees.csv": make_hires_csv([5002, 5003]),
    "h/6/hired_employees.csv": make_hires_csv([5003, "005004", " 5005. "]),
    "h/7/hired_employees.csv": make_hires_csv(
        ["7.5", "x", 2**63, "", "1e3", ".0", "\t7", "- 7", " ", 5006]
    ),
    "h/8/hired_employees.csv": f"{2**63 - 1},Bo,junk,2\n{-(2**63)},,2021-12-31,2,2\n5007,Cy,2021-01-01,4,99\n",
    "h/9/hired_employees.csv": f"5008,Di,,x,{2**64}\n5006,Other,,1,1\n,Ed,,1.5,1\n",
    "h/\uff5e/hired_employees.csv": make_hires_csv([6000, 6001]),
    "h/😀/hired_employees.csv": make_hires_csv([6001, 6002]),
}


def _random_record(rng: Random) -> tuple:
    clustered_date = f"2021-{rng.choice(['03', '04'])}-{rng.randint(1, 30):02d}"
    return (
        rng.choice(NAMES),
        rng.choice([rng.choice(DATES), clustered_date]),
        rng.choice([1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8, -(2**40), 99, None]),
        rng.choice([1, 1, 1, 1, 2, 3, 4, 5, 99, None]),
    )


def hires() -> list[tuple]:
    rng = Random(1)
    ids = [
        -(2**61),
        -70_000,
        -2,
        0,
        65_535,
        65_536,
        2**32 - 1,
        2**32 + 1,
        2**62,
        *rng.sample(range(1, 1500), 1200),
    ]
    return [(hire_id, *_random_record(rng)) for hire_id in ids]


def feed() -> list[tuple]:
    """Return unordered feed messages with duplicates, tied timestamps and key skew (a third share one ID)."""
    rng, existing_hires = Random(2), hires()
    common_records = [
        _random_record(rng),
        _random_record(rng),
        (None, None, None, None),
    ]
    messages = []
    for message_id in rng.sample(range(10_000), 600):
        received_at = datetime(2021, 9, 30, 23) + timedelta(
            hours=rng.choice([0, 1, 2, 900, 2209, 2210])
        )
        hire_id = rng.choice(
            [
                0,
                0,
                None,
                rng.randint(1, 40),
                rng.randint(1, 1500),
                rng.randint(2000, 2030),
            ]
        )
        row = rng.choice(
            [
                (hire_id, *_random_record(rng)),
                *((hire_id, *record) for record in common_records),
                rng.choice(existing_hires),
            ]
        )
        messages.append(
            (message_id, received_at, rng.choice(["north", "North", None]), *row)
        )
    return messages + rng.sample(messages, 60)


def make_bucket_objects() -> list[tuple]:
    rng = Random(3)
    upload_times = [
        datetime(2021, 5, 1),
        datetime(2021, 12, 31, 23, 59, 59),
        datetime(2022, 1, 1),
    ]
    return [
        (key, rng.choice(upload_times), as_bytes(content))
        for key, content in FILES.items()
    ]


def tables() -> dict[str, list[tuple]]:
    return {
        "departments": DEPARTMENTS,
        "jobs": JOBS,
        "hired_employees": hires(),
        "hire_feed": feed(),
        "bucket_objects": make_bucket_objects(),
    }
