"""Small test corpora built from synthetic words and languages."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es ing tion".split(),
    "de": "sch ung ein ch ge keit ü ä pf ber lich ver".split(),
    "fr": "eau é è ou ment aux ç oi ier elle que".split(),
}
COMMON_WORDS = {
    "en": ["the", "of", "and", "is"],
    "de": ["der", "die", "und", "ist"],
    "fr": ["le", "les", "et", "est"],
}


def generate_prose(seed: object, num_words: int = 80, lang: str = "en") -> str:
    rng = random.Random(str(seed))

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(COMMON_WORDS[lang])
        stem = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        return stem + rng.choice(["", "", "", "", ",", "."])

    return (
        "".join(
            generate_word() + ("\n" if i % 30 == 29 else " ") for i in range(num_words)
        )
        .strip()
        .capitalize()
    )


# Null and duplicate IDs, duplicate rows, and null, blank, non-ASCII or very long texts.
EDGE_CASE_DOCUMENTS: list[Document] = [
    (-7, "one"),
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c\n"),
    (9004, "12345 !!! ..."),
    (9005, "İSTANBUL Straße ÉTÉ 中文字符 🙂🙂 a b \x00 é"),
    (9006, generate_prose("twice")),
    (9006, generate_prose("twice")),
    (9007, generate_prose("first version")),
    (9007, generate_prose("second version")),
    (None, generate_prose("no id")),
    (None, None),
    (2**62, generate_prose("very long", 60_000)),
    (9008, "x" * 20_000),
]


def make_documents_df(
    spark: SparkSession,
    documents: Iterable[Document],
    **extra_columns: Sequence[str | None],
) -> DataFrame:
    doc_ids, texts = tuple(zip(*documents)) or ((), ())
    columns = {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **extra_columns}.items()
    }
    return spark.createDataFrame(
        pa.table({"doc_id": pa.array(doc_ids, pa.int64()), **columns})
    )


def with_conflicting_columns(docs_df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns, plus one whose name needs quoting."""
    return docs_df.withColumns(
        {name: lit("mine") for name in (*column_names.split(), "odd.name")}
    )


def rows(df: DataFrame) -> Counter[tuple]:
    return Counter(map(tuple, df.collect()))


def find_connected_components(nodes: Sequence, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_runs_in_the_jvm(df: DataFrame) -> None:
    assert not any(
        operator in get_executed_plan(df)
        for operator in ("Python", "Pandas", "InArrow", "Cartesian", "NestedLoop")
    )
