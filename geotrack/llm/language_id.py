"""Language of a text by compression.

For each language a zstandard dictionary is made of raw sample text. A text is
compressed with every dictionary; the language whose dictionary leaves the
fewest bytes is the answer, and a lead below MIN_MARGIN is too narrow to accept.
Long texts are compressed in blocks that each start from the dictionary again:
further on, a text would be compressed from its own earlier part, equally well in
every language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_BYTES = 120_000  # text of one language's dictionary (plus the rest of the last text)
SAMPLE_TEXTS = 400      # texts looked at for it
USUAL_BYTES = 4_000     # longer texts are sampled only where a language has too few others
MIN_MARGIN = 0.002      # least lead over the second language, as a share of its bytes
LEVEL, SHORTEST_MATCH = 6, 3
LEAD_IN = 500           # sample text put before each text, so that short texts are encoded too
BLOCK_BYTES = 16_384    # text compressed at once
UNKNOWN = "und"

_WORD_SIGN = re.compile(r"[^\W\d_]")  # letters, and a few numbers such as fractions
# ASCII letters stay, other ASCII characters become spaces, the rest is kept.
_LETTERS_ONLY = bytes(b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))


def _has_letter(text: str) -> bool:
    return any(sign[0].isalpha() for sign in _WORD_SIGN.finditer(text))


def _plain(text: str) -> bytes:
    """Lower-case letters with one space between words."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS_ONLY).split())


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> dict[str, bytes]:
    """Sample text of every language of the labelled rows, the most frequent first.

    Takes whole texts in a fixed random order until SAMPLE_BYTES are reached, from
    SAMPLE_TEXTS texts at most; rows without text or language are not used.
    """
    size = F.octet_length("text")
    rows = (labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.xxhash64(id_col, text_col).alias("draw"))
            .where("lang is not null and text is not null")
            .withColumn("long", size > USUAL_BYTES))
    order = Window.partitionBy("lang").orderBy("long", "draw", "text")
    sample = (rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE_TEXTS)
              .withColumn("before", F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, -1)))
              .where(F.coalesce("before", F.lit(0)) < SAMPLE_BYTES)
              .select("lang", "n", "text").collect())
    texts: dict[str, list[bytes]] = {row["lang"]: [] for row in rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()}
    for row in sorted(sample, key=lambda r: r["n"]):
        texts[row["lang"]].append(_plain(row["text"]))
    return {lang: b" ".join(parts) for lang, parts in texts.items()}


def _classify(batches: Iterator[pa.RecordBatch], samples: dict[str, bytes]) -> Iterator[pa.RecordBatch]:
    coders = []
    for lang, sample in samples.items():
        settings = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, min_match=SHORTEST_MATCH, dict_size=len(sample), write_content_size=False, write_checksum=False,
            write_dict_id=False)
        shared = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        shared.precompute_compress(compression_params=settings)
        coder = zstandard.ZstdCompressor(compression_params=settings, dict_data=shared)
        lead = sample[-LEAD_IN:] + b" "
        coders.append((lang, coder, lead, len(coder.compress(lead))))
    for batch in batches:
        langs, scores, margins = [], [], []
        for text in batch.column("text"):
            text = text.as_py()
            if not coders or text is None or not _has_letter(text):
                langs.append(UNKNOWN)
                scores.append(0.0)
                margins.append(0.0)
                continue
            plain = _plain(text)
            blocks = [plain[i:i + BLOCK_BYTES] for i in range(0, len(plain), BLOCK_BYTES)]
            sizes = sorted(((max(sum(len(coder.compress(lead + block)) - own for block in blocks), 1), lang)
                            for lang, coder, lead, own in coders), key=lambda x: x[0])
            best = sizes[0][0]
            langs.append(sizes[0][1])
            scores.append(1 / sum(2.0 ** -min(size - best, 1000) for size, _ in sizes))
            margins.append(1 - best / sizes[1][0] if len(sizes) > 1 else 1.0)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(margins, pa.float64())],
            names=["id", "lang_pred", "score", "margin"])


def identify(docs: DataFrame, samples: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every row: ``id_col``, lang_pred, score (0 to 1), margin, accepted.

    Texts that are null or have no letter get the language 'und', score 0 and are
    not accepted; so do all texts when ``samples`` is empty. Equal sizes go to the
    language that comes first in ``samples`` and are not accepted either.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(partial(_classify, samples=samples), f"id {kind}, lang_pred string, score double, margin double")
            .withColumn("accepted", F.col("margin") >= MIN_MARGIN).withColumnRenamed("id", id_col))


def with_known_language(docs: DataFrame, samples: dict[str, bytes], text_col: str = "text") -> DataFrame:
    """The rows whose language is accepted, unchanged."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.RecordBatch.from_arrays([pa.nulls(batch.num_rows), batch.column(text_col)], names=["id", "text"])
            for found in _classify(iter([texts]), samples):
                yield batch.filter(pa.array([m >= MIN_MARGIN for m in found.column("margin").to_pylist()], pa.bool_()))
    return docs.mapInArrow(run, docs.schema)
