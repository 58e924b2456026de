"""Small test corpora and shared helpers. All texts are synthetic."""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "sta", "thé", "on", "ed", "ing", "ü", "qua")

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "it's 12345, isn't   it?\n\n  We'll see…  ",
    "a <|endoftext|> b  <|endoftext|>c<|endoftext",
    "ÉCOLE école İ ſ K 漢字 кошка 😀\u00a0\u2003 x\u0085 \u3000y \u0558\u058b a\x1c b",
    "nul\x00byte and back\\slash",
    "x" * 70_000,
)

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id row hash key order size rank count copy shard slot score spans node kept digest label rate tie _slice "
    "content_hash listed_id pre_token chat block length `dotted.name`"
).split()


def generate_text(rng: Random, n_words: int) -> str:
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 9 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def make_edge_case_rows(n_regular: int = 40) -> list[tuple[int | None, str | None]]:
    """Return rows with regular, edge-case, very long and duplicate texts, and null, duplicate and extreme ids."""
    rng = Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 40_000),
        *(generate_text(rng, rng.randint(3, 400)) for _ in range(n_regular)),
    ]
    rows = list(enumerate(texts, start=10))
    last_id, last_text = rows[-1]
    return [
        *rows,
        rows[-2],
        (last_id, "another text under the same id"),
        (None, last_text),
        (None, "a text without an id"),
        (-(2**63), texts[-3].replace(" ", " \t ")),
        (2**63 - 1, None),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from the rows, adding any CONFLICTING_COLUMNS that are not in the schema."""
    extra_columns = (
        lit("extra").alias(name.strip("`")) for name in CONFLICTING_COLUMNS
    )
    df = spark.createDataFrame(rows, schema)
    return df.select(
        "*",
        *(
            column
            for column, name in zip(extra_columns, CONFLICTING_COLUMNS)
            if name not in df.columns
        ),
    )


def compute_component_ids(
    ids: list[int | None], edges: list[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest non-null id in each row's connected component. Edges are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for row in merged:
                components[row] = merged
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def has_no_python_udfs(df: DataFrame) -> bool:
    return not any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "InArrow")
    )
