"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowtide.llm.tokens import Encoding
from rowtide.session import create_local_dataframe

Row = tuple[int | None, str | None]

# Column names that the operators use internally.
CLASHING_COLUMNS = """
    id row key hash lane run kept score shard leaf epoch n_tokens length start ids features label
    prediction probability fingerprint keeper result content spans count offset a.b
""".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = ["ka", "lo", "Mi", "né", "ru", "sa", "tö", "ve", "an", "is", "or", "ul"]
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) + rng.choice(separators)
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[Row]:
    """Build normal rows plus duplicates, blanks, special characters, very long text and bad IDs."""
    passage = generate_text(100, 90)
    footer = "\nThis Line closes many of the documents in the corpus. "
    rows = [(i, generate_text(i, 20 + 15 * i) + footer) for i in range(12)]
    rows += [(20 + i, generate_text(30 + i, 30) + passage + str(i)) for i in range(4)]
    rows += [(30, rows[9][1]), (31, rows[9][1]), (32, rows[11][1] + "more")]
    rows += [
        (40, None),
        (41, ""),
        (42, " \t\r\n\x0b\x0c"),
        (43, "one"),
        (44, "ONE"),
        (45, "a b"),
    ]
    rows += [
        (46, "ÉÀ ß  x \n 日本語 😀 é <|endoftext|> it's 12,5\x00." + footer.upper())
    ]
    rows += [
        (-7, generate_text(50, 40_000)),
        (2**62, "z" * 3_000),
        (None, generate_text(51, 30) + footer),
    ]
    return rows + [rows[8], (3, generate_text(52, 25))]


def documents(spark: SparkSession, rows: Sequence[Row]) -> DataFrame:
    """Build a three-partition documents DataFrame with extra columns to expose name collisions."""
    docs = create_local_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(3)
    bucket = F.pmod("doc_id", F.lit(20))
    return docs.select(
        "*",
        F.get(F.lit(["en", "de"]), (bucket % 3).cast("int")).alias("lang"),
        F.concat(F.lit("src"), bucket).alias("source"),
        F.length("text").cast("bigint").alias("n_chars"),
        *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS),
    )


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def id_sort_key(doc_id: int | None) -> float:
    return float("-inf") if doc_id is None else doc_id


def encode_token_ids(text: str | None, encoding: Encoding) -> list[int]:
    encoded = _load_tokenizer(encoding.path).encode(
        text or "", add_special_tokens=False
    )
    return [*encoded.ids, encoding.end_id]


@cache
def _load_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)
