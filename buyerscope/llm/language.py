"""Compression-based language identification.

Each language has a zstandard raw-content dictionary built from passages of its labelled documents.
A text is compressed with every dictionary, and the language with the smallest output is predicted.
The prediction is rejected if its margin over the runner-up is too small.
"""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    length,
    lit,
    sort_array,
    struct,
    substring,
    when,
)

from buyerscope.functions.draws import uniform
from buyerscope.llm.batches import make_text_udf
from buyerscope.llm.corpus import (
    bounded_sample,
    broadcast_model,
    select_texts,
    sanitized_text,
)

UNDETERMINED = "und"
MIN_MARGIN = 0.03
MAX_LANGUAGES = 256

_SAMPLE_PASSAGE_CHARS = 512
# Compress in chunks, since a long text soon matches its own content better than any dictionary.
_PART_BYTES = 4096
# Compressible padding. Without it, very short texts are stored uncompressed with every dictionary.
_FILLER = bytes(32)
_IGNORED_CHARS = (string.punctuation + string.digits).encode()
_PREDICTION_SCHEMA = "struct<language string, score double, margin double>"


@dataclass(frozen=True)
class LanguageDictionaries:
    """Compression dictionaries by language. Ties go to the earlier entry in ``contents``."""

    contents: dict[str, bytes]
    level: int = 5

    def compressed_sizes(self, text: str) -> np.ndarray:
        """Return the compressed size in bytes of the full normalized text for each dictionary."""
        data = _normalize_text(text)
        offsets = range(0, len(data), _PART_BYTES)
        chunks = [data[offset : offset + _PART_BYTES] + _FILLER for offset in offsets]
        return np.array(
            [sum(map(len, map(c.compress, chunks))) for c in self._compressors]
        )

    def guess(self, text: str) -> tuple[str, float, float]:
        """Return the best language, its softmax score over sizes and its margin over the next."""
        if not self.contents or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0
        sizes = self.compressed_sizes(text)
        best, *others = np.argsort(sizes, kind="stable")
        margin = 1 - sizes[best] / sizes[others[0]] if others else 1.0
        return list(self.contents)[best], 1 / np.exp(sizes[best] - sizes).sum(), margin

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        # Short matches provide most of the signal in short texts.
        params = zstandard.ZstdCompressionParameters.from_level(
            self.level,
            min_match=4,
            window_log=20,
            hash_log=17,
            write_content_size=False,
        )
        compressors = []
        for content in self.contents.values():
            zdict = zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            )
            zdict.precompute_compress(compression_params=params)
            compressors.append(
                zstandard.ZstdCompressor(dict_data=zdict, compression_params=params)
            )
        return compressors

    def __reduce__(self) -> tuple:
        return type(self), (self.contents, self.level)


def fit_dictionaries(
    documents: DataFrame, passages_per_language: int = 256, seed: int = 0
) -> LanguageDictionaries:
    """Build a dictionary per language from the ``text`` and ``lang`` of labelled documents.

    Samples up to ``passages_per_language`` documents per language and takes one 512-character
    passage from each at a random offset. Rows with a null language or no letters are ignored.
    """
    labelled = documents.select("doc_id", "lang", sanitized_text().alias("text"))
    valid_docs = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    max_offset = greatest(length("text") - _SAMPLE_PASSAGE_CHARS, lit(0))
    start = (uniform(seed, "passage", "doc_id") * max_offset).cast("int") + 1
    passage = substring("text", start, _SAMPLE_PASSAGE_CHARS).alias("passage")
    sample = bounded_sample(
        valid_docs.select("doc_id", "lang", passage),
        passages_per_language,
        seed,
        by="lang",
    )
    passages = sort_array(collect_list(struct("place", "passage")))["passage"]
    rows = (
        sample.groupBy("lang").agg(passages.alias("passages")).take(MAX_LANGUAGES + 1)
    )
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"Expected at most {MAX_LANGUAGES} languages.")
    rows.sort(key=lambda row: (-len(row.passages), row.lang))
    return LanguageDictionaries(
        {row.lang: _normalize_text(" ".join(row.passages)) for row in rows}
    )


def identify_languages(
    documents: DataFrame,
    dictionaries: LanguageDictionaries,
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Return ``doc_id``, ``best_language``, ``score``, ``margin`` and ``language`` for every row.

    The margin is the fraction of bytes that the best dictionary saves over the runner-up.
    ``language`` is ``best_language``, or "und" if the margin is below ``min_margin``, as in a tie.
    Both are "und", with score 0, if the text is null or has no letters, or if there are no
    dictionaries. Rows are classified independently, so duplicate rows and null ids are preserved.
    """
    model = broadcast_model(documents, dictionaries)

    def predict_batch(batch: pa.Array) -> pa.Array:
        fields = {
            "language": pa.string(),
            "score": pa.float64(),
            "margin": pa.float64(),
        }
        return pa.array(map(model.value.guess, batch.to_pylist()), pa.struct(fields))

    prediction = make_text_udf(predict_batch, _PREDICTION_SCHEMA)("text").alias("guess")
    predictions = (
        select_texts(documents).select("doc_id", prediction).select("doc_id", "guess.*")
    )
    accepted = when(col("margin") >= min_margin, col("best_language"))
    return predictions.withColumnRenamed("language", "best_language").withColumn(
        "language", accepted.otherwise(UNDETERMINED)
    )


def _normalize_text(text: str) -> bytes:
    """Lowercase and strip digits and punctuation so casing and markup do not bias predictions."""
    return f" {text.lower()} ".encode().translate(
        bytes.maketrans(b"\n", b" "), _IGNORED_CHARS
    )
