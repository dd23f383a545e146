"""Helpers for building small test corpora. All words, texts and languages are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id long, text string"

# Covers nulls, whitespace, control characters, Unicode, special tokens and punctuation.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "two words",
    "a\0b \x1c\x1f \x85 no\xa0break\u2028line\u3000wide",
    "It's IT'S we'll  they've\n\n  3.14 1,000   ",
    "e\u0301 É J\u030c İstanbul ΟΔΟΣ ǅ ß ẞ ﬁ",
    "漢字かな交じり文。한국어 עברית 🙂👩‍👩‍👧",
    "<|endoftext|> end.<|startoftext|>_. a.b,c!d",
    "#*$%&|<> \\ \" ' ` {} [] ^ $1",
]
# Names that collide with the operators' temporary columns, and names that need quoting.
CLASHING_NAMES = (
    "anchor cell count data digest features first id_hash label order prediction probability "
    "result row size spans within words a.b `c"
).split() + ["carried 0 text"]


class SyntheticLanguage:
    """Generates text from syllables and function words listed in descending frequency."""

    def __init__(self, syllables: str, function_words: str):
        self._syllables = syllables.split()
        self._function_words = function_words.split()

    def words(self, count: int, seed: object) -> list[str]:
        rng = random.Random(f"{seed} {self._syllables}")
        weights = [1 / rank for rank in range(1, len(self._function_words) + 1)]
        return [
            (
                rng.choices(self._function_words, weights)[0]
                if rng.random() < 0.3
                else "".join(rng.choices(self._syllables, k=rng.randint(3, 4)))
            )
            for _ in range(count)
        ]

    def text(self, count: int, seed: object) -> str:
        words = self.words(count, seed)
        sentences = (" ".join(words[i : i + 9]) for i in range(0, count, 9))
        return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


LANGUAGES = {
    "en": SyntheticLanguage(
        "th er ing on re st wh ly ea nd ow sh", "the of and to in is"
    ),
    "nl": SyntheticLanguage(
        "th er ing on re st ij aa oe nd ge sch", "de het een van in is"
    ),
    "es": SyntheticLanguage("ci ón ra do ña os ue ll ta mi ez co", "de la que el en y"),
    "pt": SyntheticLanguage("ci ão ra do nh os ei lh ta mi õe co", "de a que o em e"),
    "xx": SyntheticLanguage("ж ща ко ть ни ый про ст", "и в не на"),
}
PROSE = LANGUAGES["en"]


def table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str = DOCS_SCHEMA
) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = pa.array([tuple(row) for row in rows], pa.struct(to_arrow_schema(schema)))
    return spark.createDataFrame(pa.Table.from_struct_array(records), schema).coalesce(
        2
    )


def make_numbered_docs(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def has_clashing_columns_intact(rows: Sequence) -> bool:
    return all(row[name] == name for row in rows for name in CLASHING_NAMES)


def replace_every_nth_word(
    words: Sequence[str], step: int, tag: object = "", first: int = 0
) -> list[str]:
    """Replace every `step`-th word with a placeholder, starting at index `first`."""
    return [
        f"new{tag}x{i}" if i % step == first else word for i, word in enumerate(words)
    ]
