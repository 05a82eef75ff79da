"""Small test corpora and assertions shared by all operator tests. All texts are synthetic."""

import random

from pyspark.sql.functions import lit

from tests.support.plans import get_query_plan
from tests.support.rows import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "_key",
        "_KEY_",
        "_found",
        "_salt",
        "_scatter",
        "_findings",
        "_copies",
        "_reading",
    ),
    *(
        "_verdict",
        "count",
        "group",
        "node",
        "first",
        "line",
        "slot",
        "length",
        "place",
        "a.b",
    ),
)


def create_documents_df(spark, rows):
    """Create a DataFrame from (doc_id, text[, source]) tuples; source defaults to "web"."""
    return create_df(spark, DOCUMENT_SCHEMA, [(*row, "web")[:3] for row in rows])


def generate_words(num_words, seed):
    """Generate a reproducible random word sequence that differs for each seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(num_words)]


def with_clashing_columns(rows):
    return rows.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(rows):
    assert rows
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def assert_no_python_udfs(rows):
    assert not any(
        keyword in get_query_plan(rows) for keyword in ("Python", "Pandas", "InArrow")
    )
