"""Near duplicates by SimHash fingerprints, searched with Golay-code keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litigia.llm.batches import map_texts
from litigia.llm.components import connected_components
from litigia.llm.golay import correction_table, fuzzy_keys

SEED = 42
#: The three segments of a fingerprint: first bit and width. Two wrong bits leave one of them whole.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Differing bits that the keys are sure to find.
MAX_DISTANCE = 2
#: Members above which a key's fingerprints are linked through their neighbours instead of in pairs.
CROWD = 48

_BITS_OF_BYTES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: str, words: int) -> int:
    """The 64-bit SimHash of a text's shingles of `words` words, repeats included; 0 without words."""
    joined = b" ".join(text.encode("utf-8").lower().split())  # bytes.lower() changes A-Z only, split() knows six spaces
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32).tolist()
    starts, ends = [0, *(gap + 1 for gap in gaps)], [*gaps, len(joined)]
    spans = zip(starts, ends[words - 1 :]) if len(starts) >= words else [(0, len(joined))]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    by_byte = hashes.view(np.uint8).reshape(-1, 8).astype(np.int64) + np.arange(8) * 256
    ones = np.bincount(by_byte.ravel(), minlength=2048).reshape(8, 256) @ _BITS_OF_BYTES
    return int(np.packbits(ones.ravel() * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every whole text; the fingerprint's 64 bits are held in a signed long."""

    def start():
        return lambda texts: [np.array([simhash(t, words) for t in texts], dtype=np.uint64).view(np.int64)]

    return map_texts(docs, ["doc_id"], "fingerprint long", start)


def search_keys(prints: DataFrame) -> DataFrame:
    """(fingerprint, key): fingerprints at most two bits apart share at least one key.

    Two wrong bits leave one of three segments whole. That segment, exactly,
    joined with a Golay key of the next one, which at most two bits change,
    is a key: 33 or 34 bits that unrelated fingerprints rarely share.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = correction_table()
        for batch in batches:
            signed = np.asarray(batch.column(0))
            bits = signed.view(np.uint64)
            parts = [(bits >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
            keys = []
            for i, whole in enumerate(parts):
                fuzzy = fuzzy_keys(parts[(i + 1) % 3], table)
                keys.append(((whole[:, None] << 14) | (fuzzy << 2) | i))
            keys = np.concatenate(keys, axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(signed, keys.shape[1])), pa.array(keys.ravel())], names=["fingerprint", "key"]
            )

    return prints.select("fingerprint").mapInArrow(run, "fingerprint long, key long").distinct()


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all different fingerprints at most two bits apart.

    Keys with few members are joined in pairs and verified. A crowded key
    would give pairs with the square of its members, so its fingerprints
    are linked through midpoints: each stands under itself and its 64
    neighbours at one bit, and whatever meets there is at most two bits
    apart, so one link to the smallest is enough. That is linear in the
    members and loses no connection.
    """
    keyed = search_keys(prints)
    shared = keyed.groupBy("key").count().where("count > 1")
    members = keyed.join(shared, "key").checkpoint()
    few = members.where(F.col("count") <= CROWD)
    left, right = few.select("key", F.col("fingerprint").alias("a")), few.select("key", F.col("fingerprint").alias("b"))
    pairs = left.join(right, "key").where("a < b").where(F.bit_count(F.expr("a ^ b")) <= MAX_DISTANCE).select("a", "b")

    crowd = members.where(F.col("count") > CROWD).select("fingerprint").distinct()
    flips = F.expr("concat(array(fingerprint), transform(sequence(0, 63), i -> fingerprint ^ shiftleft(1L, i)))")
    meeting = crowd.select("fingerprint", F.explode(flips).alias("midpoint"))
    stars = meeting.groupBy("midpoint").agg(F.collect_list("fingerprint").alias("near")).where("size(near) > 1")
    stars = stars.select(F.explode("near").alias("a"), F.array_min("near").alias("b")).where("a <> b")
    return pairs.unionByName(stars).distinct()


def group_near_copies(docs: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    Fingerprints link when at most two bits differ; a component is all that
    links reach, named by its smallest doc_id. Equal fingerprints are one
    node, so thousands of copies make no pairs. Null, empty and blank texts
    have fingerprint 0 and link like any other; a text shorter than a
    shingle is one shingle; repeated rows are copies; an empty table gives
    no rows.
    """
    prints = fingerprints(docs, words).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    parts = connected_components(near_links(nodes))
    named = nodes.join(parts, nodes["fingerprint"] == parts["id"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, words: int = 3) -> DataFrame:
    """The documents that stay when the smallest doc_id of each component stays; all its rows, if it is repeated."""
    dropped = group_near_copies(docs, words).where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
