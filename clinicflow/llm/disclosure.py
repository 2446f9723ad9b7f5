"""Personal data in texts, and the terms around it that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern. Each
value is a protected entity. Hiding the value alone may not be enough: a term
that the corpus uses almost only in documents with one entity still identifies it.
How much a term reveals is estimated from co-occurrence over the whole corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.ngram_join import ngram_jaccard_join
from clinicflow.llm.python_tasks import map_batches
from clinicflow.llm.storage import stored
from clinicflow.llm.text_blocks import TextBlock, mix, text_blocks

KINDS = ["email", "ip", "card", "phone"]
LABELS = {kind: f"[{kind}]" for kind in KINDS} | {"general": "[term]", "removed": ""}

LOCAL_PART = frozenset(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(rb"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(rb"[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(rb"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = bytes(set(range(256)) - set(b"0123456789"))
TRIMMED = np.isin(np.arange(256), list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))


def passes_luhn(digits: bytes) -> bool:
    """Whether a number's check digit fits."""
    values = [d - 48 for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def _emails(data: bytes) -> Iterator[tuple[int, int]]:
    end = 0
    at = data.find(b"@")
    while at >= 0:
        start = at
        while start > end and data[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(data, at + 1)
        if start < at and domain:
            end = domain.end()
            yield start, end
        at = data.find(b"@", max(at + 1, end))


def _matches(pattern: re.Pattern, data: bytes, starts: list[int]) -> Iterator[tuple[int, int]]:
    """Matches that begin at one of ``starts`` and don't overlap."""
    end = 0
    for start in starts:
        if start >= end and (found := pattern.match(data, start)):
            end = found.end()
            yield start, end


def find_personal_data(block: TextBlock) -> list[tuple[int, int, int]]:
    """Kind (as a number), start and end byte of all findings in a block.

    A number can only begin where a run of digits does, and no pattern matches
    a line feed, so one look at the block finds the matches of each of its texts.
    """
    data = block.data.tobytes()
    digit = (block.data >= 48) & (block.data <= 57)
    runs = np.flatnonzero(digit & ~np.append(False, digit[:-1])).tolist()
    plus = np.flatnonzero(block.data == 43).tolist()
    found = [(0, *span) for span in _emails(data)]
    found += [(1, a, b) for a, b in _matches(IP, data, runs) if all(len(p) < 4 and int(p or b"0") < 256 for p in (part.lstrip(b"0") for part in data[a:b].split(b".")))]
    for a, b in _matches(CARD, data, runs):
        digits = data[a:b].translate(None, NOT_DIGIT)
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, a, b))
    found += [(3, a, b) for a, b in _matches(PHONE, data, plus) if 8 <= len(data[a:b].translate(None, NOT_DIGIT)) <= 15]
    return found


def _terms(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word without the punctuation around it."""
    starts, ends = (bound.copy() for bound in block.words)
    for _ in range(3):
        starts += TRIMMED[block.data[starts]] & (starts < ends - 1)
        ends -= TRIMMED[block.data[ends - 1]] & (starts < ends - 1)
    return starts, ends, block.span_hashes(starts, ends).view(np.int64)


def _places(block: TextBlock, at: np.ndarray) -> np.ndarray:
    """The character, counted from the start of its text, at which each byte position lies."""
    characters = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))
    return characters[at] - characters[block.bounds[np.searchsorted(block.bounds[:-1], at, "right") - 1]]


def _mentions(texts: DataFrame) -> DataFrame:
    """Findings of each document, and the different entities among them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                found = find_personal_data(block)
                spans: list[list[dict]] = [[] for _ in range(block.size)]
                entities: list[set[int]] = [set() for _ in range(block.size)]
                if found:
                    kind, start, end = np.array(sorted(found)).T
                    columns = (block.text_of(start), kind, _places(block, start), _places(block, end), block.span_hashes(start, end).view(np.int64))
                    for d, k, first, last, entity in zip(*(c.tolist() for c in columns), strict=True):
                        spans[d].append({"kind": KINDS[k], "start": first, "end": last})
                        entities[d].add(entity)
                given = [batch.column(c).slice(block.first, block.size) for c in ("doc_id", "row_key")]
                listed = pa.array([list(e) for e in entities], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*given, pa.array(spans, SPANS), listed], names=["doc_id", "row_key", "spans", "entities"])

    schema = "doc_id long, row_key long, spans array<struct<kind string, start int, end int>>, entities array<long>"
    return map_batches(texts.select("doc_id", "text", "row_key"), run, schema)


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _term_places(texts: DataFrame) -> DataFrame:
    """Every place of every term outside personal data: ``row_key``, ``term``, ``start``, ``end``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                start, end, term = _terms(block)
                edges = np.zeros(len(block.data) + 1, np.int32)
                for _, a, b in find_personal_data(block):
                    edges[a] += 1
                    edges[b] -= 1
                hidden = np.concatenate(([0], np.cumsum(np.cumsum(edges) > 0)))
                free = hidden[end] == hidden[start]
                start, end, term = start[free], end[free], term[free]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("row_key").take(pa.array(block.first + block.text_of(start))),
                        pa.array(term),
                        pa.array(_places(block, start).astype(np.int32)),
                        pa.array(_places(block, end).astype(np.int32)),
                    ],
                    names=["row_key", "term", "start", "end"],
                )

    return map_batches(texts.select("row_key", "text"), run, "row_key long, term long, start int, end int")


def _term_documents(docs: DataFrame) -> DataFrame:
    """In how many documents each term of the corpus stands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for block in text_blocks(batch.column("text")):
                starts, _, term = _terms(block)
                pairs = mix(term.view(np.uint64) + mix(block.text_of(starts).astype(np.uint64)))
                found.append(term[np.unique(pairs, return_index=True)[1]])
            terms, counts = np.unique(np.concatenate(found), return_counts=True) if found else (np.empty(0, np.int64),) * 2
            yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(counts)], names=["term", "n"])

    return map_batches(docs.select("text"), run, "term long, n long").groupBy("term").agg(F.sum("n").alias("documents"))


def find_disclosures(docs: DataFrame, min_contexts: int = 3, general_bits: float = 1.0, removed_bits: float = 0.5) -> DataFrame:
    """One row per document with its personal data and the terms that reveal it.

    ``email``, ``ip``, ``card`` and ``phone`` are matched from the left without
    overlaps within a kind; IP parts over 255, card numbers without 16 to 19
    digits and a valid check digit, and phone numbers without 8 to 15 digits are dropped.

    For a term and an entity that share documents, the chance that a document with
    the term speaks of the entity is the number of documents with both over all
    documents with the term. What stays unknown about the entity, minus the
    logarithm of that chance, is measured in bits: up to ``removed_bits`` the term
    must go (``removed``), up to ``general_bits`` it is to be replaced by a general
    word (``general``), wherever it stands in the corpus. Both need ``min_contexts``
    different documents with term and entity; copies and near copies count as
    one, since they prove nothing. An entity in fewer documents is found by its pattern alone.

    Returns ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256`` (of
    the pattern matches as kind:start:end, comma-joined), ``spans`` (all findings in that
    form, by kind, then start; positions count characters) and ``row_key``.
    Null texts count as empty and have no findings. Null and repeated doc_ids
    are documents like others. Other columns are ignored.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    mentions = stored(_mentions(texts), "mentions")
    named = mentions.select("row_key", F.explode("entities").alias("entity")).groupBy("row_key", "entity").agg(F.count("*").alias("rows"))
    often = named.groupBy("entity").agg(F.count("*").alias("n")).filter(F.col("n") >= min_contexts).select("entity")
    named = stored(named.join(often, "entity"), "entities")
    examined = texts.join(named.select("row_key").distinct(), "row_key", "left_semi").dropDuplicates(["row_key"])
    examined = stored(examined.select("row_key", "text"), "texts-with-entities")
    contexts = ngram_jaccard_join(examined.withColumnRenamed("row_key", "doc_id"), n=2).select(F.col("doc_id").alias("row_key"), "class_id")
    together = (
        _term_places(examined)
        .select("row_key", "term")
        .distinct()
        .join(named.join(contexts, "row_key"), "row_key")
        .groupBy("entity", "term")
        .agg(F.countDistinct("class_id").alias("contexts"), F.sum("rows").alias("together"))
        .filter(F.col("contexts") >= min_contexts)
    )
    unknown = -F.log2(F.least(F.lit(1.0), F.col("together") / F.col("documents")))
    telling = together.join(_term_documents(docs), "term").groupBy("term").agg(F.min(unknown).alias("bits")).filter(F.col("bits") <= general_bits)
    telling = stored(telling.select("term", F.when(F.col("bits") <= removed_bits, "removed").otherwise("general").alias("kind")), "disclosing-terms")
    added = _term_places(texts).join(telling, "term").groupBy("row_key").agg(F.collect_set(F.struct("kind", "start", "end")).alias("added"))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    base = text(F.col("spans"))
    more = text(F.sort_array("added"))
    return (
        mentions.drop("entities")
        .join(added, "row_key", "left")
        .select(
            "doc_id",
            *map(count, KINDS),
            F.sha2(base, 256).alias("base_sha256"),
            F.concat_ws(",", F.when(F.size("spans") > 0, base), more).alias("spans"),
            "row_key",
        )
    )


def sanitised_texts(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with every span of ``find_disclosures`` replaced by its kind, or removed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                parts, at = [], 0
                for kind, start, end in sorted((s.split(":") for s in spans.split(",") if s), key=lambda s: (int(s[1]), -int(s[2]))):
                    if int(start) >= at:
                        parts += [text[at : int(start)], LABELS[kind]]
                    at = max(at, int(end))
                texts.append(text and "".join(parts) + text[at:])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    spans = found.select("row_key", "spans").distinct()
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    return map_batches(keyed.join(spans, "row_key").select("doc_id", "text", "spans"), run, "doc_id long, text string")
