"""Small synthetic corpora for the tests."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from millgauge.sources.tables import create_small_table

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "text_hash content_hash row kept keep_id n_tokens length line words node host payload verdict count".split()


def prose(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def perturb_text(text, seed, num_changes):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


KOREAN_TEXT = "이 문장은 시험을 위해 지어낸 것입니다 " * 9
LONG_TEXT = "\n".join(prose(f"long {line}", 200) for line in range(600))

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, LONG_TEXT),
    (9005, prose("repeated", 40)),
    (9005, prose("repeated", 40)),
    (9006, prose("one id", 40)),
    (9006, prose("two texts", 40)),
    (None, prose("no id", 40)),
    (None, None),
    (9007, "Ünïcödé 한글 😀\x00\N{NO-BREAK SPACE}İ ΟΔΟΣ " + "z" * 5000),
]


def documents(spark, records, schema="doc_id long, text string"):
    """Create a three-partition DataFrame of the records, with extra columns whose names conflict or need quoting."""
    df = create_small_table(spark, records, schema).repartition(3)
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in [*CONFLICTING_COLUMN_NAMES, "a.b", "_lookup_doc_id"]
        }
    )


def read_records(data_dir, table_name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def collect_sorted_tuples(df, *columns):
    """Collect the rows as tuples in a deterministic order."""
    return sort_records(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_records(records):
    return sorted(records, key=repr)


def smallest(ids):
    return min((value for value in ids if value is not None), default=None)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
