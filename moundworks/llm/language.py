"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts with the counts of the bytes that followed them. A byte is
encoded in the longest context in which it was observed, after an escape from each longer one (method C,
with exclusion). A text is assigned the language that encodes it in the fewest bits. Counts are not
updated during scoring, so a byte's cost depends only on the few bytes before it.

An n-gram (*gram*) is a context and its next byte, packed into an integer with a leading 1 bit that marks its length.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    shiftright,
    when,
)

from moundworks.batches import settle_worker
from moundworks.cluster import materialize, short_lived_scratch
from moundworks.llm.buffers import (
    SMALL_CHUNK_BYTES,
    get_text_buffers,
    prepare_workers,
    segment_sums,
    text_chunks,
)

UNDETERMINED = "und"
MAX_ORDER = 6
MAX_LANGUAGES = 500

# Pads the context at the start of a text. This byte never occurs in UTF-8.
_START_PADDING = 0xFF
_LETTER = r"\pL"


def extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram per byte, with `order` bytes of context, and the text boundary offsets."""
    shifted_bytes, offsets = get_text_buffers(texts)
    starts = offsets[offsets < len(shifted_bytes)]
    packed = np.zeros((len(shifted_bytes), 8), np.uint8)
    for lag in range(order + 1):
        packed[:, lag] = shifted_bytes
        shifted_bytes = np.roll(shifted_bytes, 1)
        shifted_bytes[starts] = _START_PADDING
    packed[:, order + 1] = 1
    return packed.view("<i8").ravel(), offsets


def _truncate_context(grams: np.ndarray | Column, order: int) -> np.ndarray | Column:
    """Truncate each n-gram's context to its last `order` bytes."""
    length_marker = 256 ** (order + 1)
    return grams % length_marker + length_marker


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Look up each `wanted` key in the sorted `keys` and return its value, or 0 if it is missing."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype)
    indices = np.searchsorted(keys, wanted).clip(max=len(keys) - 1)
    return np.where(keys[indices] == wanted, values[indices], 0)


class ContextTree:
    """N-gram counts for one language. Every n-gram's lower-order suffixes must also be present.

    For a pruned tree, `pruned_mass` gives, per n-gram, the weight removed from its context: the counts of the
    pruned n-grams plus one escape for each. That weight is added to the escape count, so the remaining
    n-grams keep their probabilities.
    """

    def __init__(
        self,
        grams: np.ndarray,
        counts: np.ndarray,
        order: int,
        pruned_mass: np.ndarray | None = None,
    ):
        sort_idx = np.argsort(grams)
        self._order = order
        self._grams = grams[sort_idx]
        self._counts = counts[sort_idx]
        self._contexts, context_starts = np.unique(self._grams >> 8, return_index=True)
        context_offsets = np.append(context_starts, len(grams))
        self._kinds = np.diff(context_offsets)
        self._totals = segment_sums(self._counts, context_offsets)
        self._escapes = (
            self._kinds
            if pruned_mass is None
            else self._kinds + pruned_mass[sort_idx[context_starts]]
        )

        parent_counts = np.zeros_like(self._counts)
        for k in range(1, order + 1):
            mask = self._grams >> 8 * (k + 1) == 1
            parent_counts[mask] = _lookup_sorted(
                self._grams, self._counts, _truncate_context(self._grams[mask], k - 1)
            )
        # Total count of each context's bytes in the next shorter context, where they are excluded after an escape.
        self._excluded = segment_sums(parent_counts, context_offsets)

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of the last byte of each n-gram."""
        probability = np.ones(len(grams))
        pending = np.arange(len(grams))
        excluded_distinct = excluded_total = np.zeros(len(grams), np.int64)
        for k in reversed(range(self._order + 1)):
            truncated = _truncate_context(grams[pending], k)
            count = _lookup_sorted(self._grams, self._counts, truncated)
            num_distinct, escapes, total, excluded = (
                _lookup_sorted(self._contexts, values, truncated >> 8)
                for values in (self._kinds, self._escapes, self._totals, self._excluded)
            )
            escapes -= excluded_distinct
            weight = total - excluded_total + escapes
            # Escaping from a context with no remaining candidate bytes costs zero bits.
            probability[pending] *= np.where(count > 0, count, escapes).clip(
                min=1
            ) / weight.clip(min=1)
            pending, excluded_distinct, excluded_total = (
                arr[count == 0] for arr in (pending, num_distinct, excluded)
            )
        probability[pending] /= 256 - excluded_distinct
        return -np.log2(probability)


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: Mapping[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length, in bits, of each text (rows) in each language (columns)."""
        grams, offsets = extract_byte_ngrams(texts, self.order)
        encoded = pa.array(grams).dictionary_encode()
        unique_grams = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy().astype(np.intp)
        bits = [
            segment_sums(tree.code_lengths(unique_grams)[codes], offsets)
            for tree in self.trees.values()
        ]
        return np.column_stack(bits)

    def identify(self, texts: pa.Array) -> pa.StructArray:
        is_identifiable = (
            pc.match_substring_regex(texts, _LETTER)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        is_identifiable = is_identifiable & bool(self.trees)
        bits = self.code_lengths(texts) if self.trees else np.zeros((len(texts), 1))
        min_bits = bits.min(axis=1)
        posterior = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        lang_idx = np.where(is_identifiable, bits.argmin(axis=1), len(self.trees))
        fields = {
            "lang_pred": pa.array([*self.trees, UNDETERMINED]).take(lang_idx),
            "score": pa.array(np.where(is_identifiable, posterior, 0.0)),
            "bits_per_byte": pa.array(
                min_bits / np.diff(get_text_buffers(texts)[1]).clip(min=1),
                mask=~is_identifiable,
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def fit_language_model(
    labelled_docs: DataFrame, order: int = 3, max_grams: int | None = None
) -> LanguageModel:
    """Fit a model by counting the n-grams in the `text` of every row with a `lang`. Duplicate rows all count.

    Tasks pre-aggregate and the shuffle is keyed by n-gram, so a dominant language does not cause skew.
    The model holds every n-gram and is broadcast, so its size grows with the number of distinct n-grams.
    Set `max_grams` to cap it. Only if the whole model exceeds the cap are the rarest n-grams of the largest
    languages pruned, and each remaining context keeps the total weight that it had before pruning.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {MAX_ORDER}.")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settle_worker()
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for chunk in text_chunks(texts, SMALL_CHUNK_BYTES):
                    grams, counts = np.unique(
                        extract_byte_ngrams(texts[chunk], order)[0], return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(grams)),
                            "gram": grams,
                            "count": counts,
                        }
                    )

    prepare_workers(labelled_docs.sparkSession)
    total = F.sum("count").alias("count")
    examples = labelled_docs.select(col("lang").cast("string"), "text").dropna()
    longest = (
        examples.mapInArrow(count_ngrams, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(total)
    )
    all_orders = array(*(_truncate_context(col("gram"), k) for k in range(order + 1)))
    counts = (
        longest.withColumn("gram", explode(all_orders))
        .groupBy("lang", "gram")
        .agg(total)
    )
    with short_lived_scratch():
        counts = materialize(counts, "grams")
        num_languages = counts.select("lang").distinct().count()
        if num_languages > MAX_LANGUAGES:
            raise ValueError(
                f"There are {num_languages} languages; a model holds at most {MAX_LANGUAGES}."
            )
        is_pruned = max_grams is not None and counts.count() > max_grams
        table = (_prune_ngrams(counts, max_grams) if is_pruned else counts).toArrow()

    trees = {}
    for lang in sorted(table["lang"].unique().to_pylist()):
        lang_table = table.filter(pc.field("lang") == lang)
        pruned_mass = lang_table["lost"].to_numpy() if is_pruned else None
        trees[lang] = ContextTree(
            lang_table["gram"].to_numpy(),
            lang_table["count"].to_numpy(),
            order,
            pruned_mass,
        )
    return LanguageModel(order, trees)


def _prune_ngrams(counts: DataFrame, max_grams: int) -> DataFrame:
    """Keep at most `max_grams` n-grams and add a `lost` column with the weight pruned from each one's context.

    Languages share the budget evenly, most frequent n-grams first, and a small language's unused share goes to
    the others. A language's n-grams with equal counts are kept or dropped together. An n-gram's lower-order
    suffixes are at least as frequent, so they are kept with it.
    """
    histogram = counts.groupBy("lang", "count").agg(F.count("*").alias("grams"))
    lang_running_total = F.sum("grams").over(
        Window.partitionBy("lang").orderBy(desc("count"))
    )
    model_running_total = F.sum("grams").over(Window.orderBy("in_language", "lang"))
    ranked = histogram.withColumn("in_language", lang_running_total).withColumn(
        "in_model", model_running_total
    )
    min_counts = (
        ranked.filter(col("in_model") <= max_grams)
        .groupBy("lang")
        .agg(F.min("count").alias("floor"))
    )

    is_retained = col("count") >= col("floor")
    context_window = Window.partitionBy("lang", shiftright("gram", 8))
    pruned_mass = F.sum(when(is_retained, 0).otherwise(col("count") + 1)).over(
        context_window
    )
    return (
        counts.join(broadcast(min_counts), "lang")
        .withColumn("lost", pruned_mass)
        .filter(is_retained)
        .drop("floor")
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each row of `docs`, returning `doc_id`, `lang_pred`, `score` and `bits_per_byte`.

    The score is the language's posterior probability given the whole text, under a uniform prior.
    Ties are broken alphabetically. Null texts, texts without a letter, and all texts under an empty
    model get `und`, score 0 and null `bits_per_byte`. Rows are scored independently, without a shuffle,
    so null ids and duplicate rows pass through and empty input gives empty output.
    Other columns are ignored.
    """
    return docs.select("doc_id", _predict_language(docs, model).alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the rows of `docs` written in one of the model's languages, with all their columns.

    A row is dropped if it is `und`, scores below `min_score`, or exceeds `max_bits_per_byte` even in
    the best language, as happens with unseen scripts and noise. An empty model cannot apply these
    thresholds, so it drops only null texts and texts without a letter.
    """
    if not model.trees:
        return docs.filter(col("text").rlike(_LETTER))
    prediction = _predict_language(docs, model)
    return docs.filter(
        (prediction["score"] >= min_score)
        & (prediction["bits_per_byte"] <= max_bits_per_byte)
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("lang_pred string, score double, bits_per_byte double")
    def identify(texts: pa.Array) -> pa.Array:
        settle_worker()
        chunks = text_chunks(texts, SMALL_CHUNK_BYTES)
        return pa.concat_arrays(
            [broadcast_model.value.identify(texts[chunk]) for chunk in chunks]
        )

    return identify("text")
