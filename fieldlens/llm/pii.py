"""Replace PII with keyed surrogates that keep the text natural and preserve referential integrity.

Across the corpus, all mentions of an entity map to the same surrogate, no two entities share a surrogate, and no
surrogate equals a real value. Given names are exempt from the last rule: they are swapped for other common names of
the same gender and script. A surname detected in any document is replaced in all documents, unless it is a common
word, meaning that more documents use it in lowercase than capitalised.

The first pass collects the entities and checks their surrogates for collisions. Nearly every entity keeps its first
candidate, which the second pass can regenerate from the key alone. Only the collision retries and the positions of
corpus-wide surnames are joined back to the documents.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_set,
    conv,
    explode,
    inline,
    length,
    lit,
    lower,
    make_valid_utf8,
    position,
    regexp_extract_all,
    regexp_replace,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from fieldlens.llm import surrogates
from fieldlens.llm.batches import WorkerSingleton, map_column, map_texts
from fieldlens.llm.columns import unique_column_name
from fieldlens.llm.entities import (
    GENDERED_SUFFIX_PATTERN,
    WORD_PATTERN,
    EntityDetector,
    canonicalize,
)
from fieldlens.llm.names import GivenNames
from fieldlens.llm.scratch import MAX_BROADCAST_IDS, Materializer, scratch, materialize
from fieldlens.operators.joins import union_all
from fieldlens.runtime import collect_bounded

MAX_GIVEN_NAMES = 200_000

_ENTITY_KEY = ["kind", "value"]
_SPAN_FIELDS = [("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]

log = logging.getLogger(__name__)


def pseudonymize(
    docs: DataFrame,
    key: str | bytes,
    keep: Sequence[str] = ("doc_id",),
    given_names: DataFrame | None = None,
) -> DataFrame:
    """Return the ``keep`` columns, the pseudonymized ``text``, ``n_replaced`` and the surrogate ``spans`` in that text.

    Replaces email and IP addresses, phone, card, bank and social security numbers, credentials and personal names.
    The result is deterministic for a given ``key`` and corpus. Anyone with the key can test guesses, so keep it
    secret. Detected values are written to shared storage during the call and deleted before it returns.
    ``given_names`` may add up to ``MAX_GIVEN_NAMES`` ``(name, gender)`` rows, at least two per script and gender.

    Null text stays null, and text without PII is unchanged. Each row is rewritten from its own text, so null ids,
    duplicate ids and duplicate rows are all supported. An output column overwrites a ``keep`` column of the same name.
    Texts are never truncated, and empty input returns no rows.
    """
    if not key:
        raise ValueError("the key must not be empty")
    key_bytes = key.encode() if isinstance(key, str) else key
    extra_names = [] if given_names is None else _collect_extra_names(given_names)
    detector = WorkerSingleton(docs.sparkSession, EntityDetector, extra_names)
    with scratch(docs.sparkSession) as checkpoint:
        mentions = checkpoint(find_mentions(docs, detector))
        assignments = assign_surrogates(
            mentions.filter("kind != 'given_name'").select(*_ENTITY_KEY).distinct(),
            key_bytes,
            checkpoint,
        )
        retried_mentions = mentions.join(assignments.filter("attempt > 0"), _ENTITY_KEY)
        overrides = union_all(
            [
                retried_mentions,
                *_find_surname_occurrences(
                    docs, assignments.filter("kind = 'surname'"), checkpoint
                ),
            ]
        )
        overrides_by_doc = materialize(
            overrides.groupBy("document").agg(
                collect_set(struct("start", "end", "kind", "attempt"))
            )
        )

    doc_key_col = unique_column_name(docs, "document")
    attempts_col = unique_column_name(docs, "attempts")
    joined_df = docs.withColumn(doc_key_col, _document_key()).join(
        overrides_by_doc.toDF(doc_key_col, attempts_col), doc_key_col, "left"
    )
    input_struct = struct(
        make_valid_utf8("text").alias("text"), col(attempts_col).alias("attempts")
    )
    output_schema = "text string, n_replaced bigint, spans array<struct<start:int,end:int,kind:string>>"
    return map_column(
        joined_df,
        input_struct,
        partial(_replace_mentions, detector, key_bytes),
        output_schema,
        keep,
    )


def derive_corpus_key(docs: DataFrame) -> bytes:
    """Derive a key that can only be computed from all the original texts. It changes whenever any text changes."""
    digests = docs.select(sha2(col("text"), 256).alias("digest"))
    sums = (
        F.sum(conv(substring("digest", start, 16), 16, 10).cast("decimal(38,0)"))
        for start in (1, 17, 33, 49)
    )
    return hashlib.sha256(repr(tuple(digests.agg(*sums).first())).encode()).digest()


def find_mentions(
    docs: DataFrame, detector: WorkerSingleton | None = None
) -> DataFrame:
    """Return one row per mention: ``document`` key, ``start`` and ``end`` code point offsets, ``kind`` and ``value``."""
    detector = detector or WorkerSingleton(docs.sparkSession, EntityDetector)

    def detect(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                detector.get().search(texts),
                pa.list_(pa.struct([*_SPAN_FIELDS, ("value", pa.string())])),
            )
        ]

    keyed_docs = docs.select(_document_key().alias("document"), "text")
    detections = map_texts(
        keyed_docs,
        detect,
        "found array<struct<start:int,end:int,kind:string,value:string>>",
        ["document"],
    )
    return detections.select("document", inline("found"))


def assign_surrogates(
    entities: DataFrame, key: bytes, checkpoint: Materializer
) -> DataFrame:
    """Assign each distinct ``(kind, value)`` a unique ``surrogate`` that does not equal any real value.

    Each entity generates a candidate. When candidates collide, the entity with the smallest value keeps it and all
    unassigned entities retry. ``attempt`` is the number of retries.
    """
    pending = checkpoint(entities)
    real_values = pending.select("kind", col("value").alias("surrogate"))
    assigned_dfs: list[DataFrame] = []
    for attempt in count():
        reserved = union_all(
            [real_values, *(df.select("kind", "surrogate") for df in assigned_dfs)]
        )
        candidates = _generate_surrogates(pending, key, attempt).join(
            reserved, ["kind", "surrogate"], "left_anti"
        )
        accepted = checkpoint(
            candidates.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        )
        assigned_dfs.append(accepted.withColumn("attempt", lit(attempt)))
        pending = checkpoint(pending.join(assigned_dfs[-1], _ENTITY_KEY, "left_anti"))
        if pending.isEmpty():
            break
        log.info("some stand-ins of draw %d collided and are drawn again", attempt + 1)
    return union_all(assigned_dfs)


def _collect_extra_names(names_df: DataFrame) -> list[tuple[str, str]]:
    valid_df = names_df.filter("name != '' AND gender IS NOT NULL").select(
        "name", "gender"
    )
    names = list(map(tuple, collect_bounded(valid_df, MAX_GIVEN_NAMES, "given names")))
    given_names = GivenNames(names)
    if unreplaceable := [
        name
        for name, _ in names
        if given_names.exchange(b"", name.lower()) == name.lower()
    ]:
        raise ValueError(
            f"no other name of their script and gender could stand in for {unreplaceable}"
        )
    return names


def _find_surname_occurrences(
    docs: DataFrame, surnames: DataFrame, checkpoint: Materializer
) -> list[DataFrame]:
    """Locate ``surnames`` once in each document that capitalises them. Return one DataFrame, or none if there are no surnames."""
    if not (n_surnames := surnames.count()):
        return []
    text, word = col("text"), col("word")
    words = explode(array_distinct(regexp_extract_all(text, lit(WORD_PATTERN), 0)))
    keyed_docs = docs.select(
        _document_key().alias("document"), make_valid_utf8(text).alias("text")
    )
    stems = keyed_docs.withColumn("word", words).withColumn(
        "value", regexp_replace(lower(word), GENDERED_SUFFIX_PATTERN, "")
    )
    start = when(word.rlike(r"^\p{Lu}"), position(word, text) - 1).alias("start")
    if n_surnames <= MAX_BROADCAST_IDS:
        stems = stems.join(broadcast(surnames.select("value")), "value", "left_semi")
    occurrences = checkpoint(
        stems.select("document", "value", start).join(surnames, "value")
    )
    proper_nouns = (
        occurrences.groupBy("value")
        .agg((2 * F.count("start") >= F.count("*")).alias("is_proper"))
        .filter("is_proper")
    )
    capitalised = occurrences.filter("start IS NOT NULL").join(
        proper_nouns, "value", "left_semi"
    )
    return [capitalised.withColumn("end", col("start") + length("value"))]


def _document_key() -> Column:
    """Build a join key from the id and text hash. Unlike a bare id, the struct also matches when the id is null."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _generate_surrogates(entities: DataFrame, key: bytes, attempt: int) -> DataFrame:
    def generate_batch(rows: pa.Array) -> list[pa.Array]:
        candidates = [
            surrogates.draw(key, row["kind"], row["value"], attempt)
            for row in rows.to_pylist()
        ]
        return [pa.array(candidates, pa.string())]

    return map_column(
        entities,
        struct("value", "kind"),
        generate_batch,
        "surrogate string",
        _ENTITY_KEY,
    )


def _replace_mentions(
    detector: WorkerSingleton, key: bytes, rows: pa.StructArray
) -> list[pa.Array]:
    texts = rows.field("text").to_pylist()
    given_names = detector.get().given_names
    attempts = [
        {
            (kind, canonicalize(kind, text[start:end])): attempt
            for start, end, kind, attempt in map(dict.values, overrides)
        }
        for text, overrides in zip(
            texts, rows.field("attempts").fill_null([]).to_pylist(), strict=True
        )
    ]
    surnames = {
        row: [value for kind, value in entities if kind == "surname"]
        for row, entities in enumerate(attempts)
        if entities
    }
    spans = [[] for _ in texts]
    for row, mentions in enumerate(detector.get().search(rows.field("text"), surnames)):
        if not mentions:
            continue
        text, parts, read_offset, write_offset = texts[row], [], 0, 0
        for start, end, kind, value in mentions:
            if kind == "given_name":
                surrogate = given_names.inflect_like(
                    given_names.exchange(key, value), text[start:end]
                )
            else:
                surrogate = surrogates.draw(
                    key, kind, value, attempts[row].get((kind, value), 0)
                )
            replacement = surrogates.format_surrogate(kind, surrogate, text[start:end])
            parts += [text[read_offset:start], replacement]
            write_offset += start - read_offset + len(replacement)
            spans[row].append((write_offset - len(replacement), write_offset, kind))
            read_offset = end
        texts[row] = "".join([*parts, text[read_offset:]])
    counts = pa.array(list(map(len, spans)), pa.int64())
    return [
        pa.array(texts, pa.string()),
        counts,
        pa.array(spans, pa.list_(pa.struct(_SPAN_FIELDS))),
    ]
