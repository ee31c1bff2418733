"""Near-duplicate units of text: MinHash banding finds candidates, full word n-gram sets decide.

A unit is a whole document or one paragraph, named by its document and its first and last byte. Units with the same
words form one node. Nodes that share a band hash are joined into candidate components, and within a component every
pair of nodes is compared, in blocks of bounded size, so that one large group is spread over many tasks and only link
counts and a spanning forest leave them.

Node names are 64-bit hashes of the word sequence: with n different texts, the chance of any false merge is about
n² / 2^65.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.llm.components import connected_components
from stockpulse.llm.storage import stored
from stockpulse.llm.words import Words, band_hashes, ngrams, pair_keys, span_hashes, text_blocks, words

#: Nodes compared with each other in one piece of work.
BLOCK_NODES = 128
#: Sets of up to so many n-grams are looked up by exact keys where these are asked for: one to three keys each.
SMALL_SET = 9
#: Columns of the incidence matrix that are multiplied at a time.
GRAM_SLICE = 8192

UNIT = "doc_id long, start int, end int, node long, bands array<long>"
Splitter = Callable[[np.ndarray, np.ndarray, Words], np.ndarray]


def whole_documents(data: np.ndarray, offsets: np.ndarray, found: Words) -> np.ndarray:
    """Every document is one unit."""
    return found.rows


def signed_units(docs: DataFrame, split: Splitter, n: int, bands: int, rows: int, least_words: int, exact: float | None = None) -> DataFrame:
    """The units of ``docs`` (doc_id, text) with at least ``least_words`` words, their node and their band hashes.

    With ``exact``, a similarity over 0.5, units of at most ``SMALL_SET`` different n-grams have keys in place of band hashes,
    by which all units of that similarity to them are found. Units with the same words have the same band hashes; of those
    that are read together only the first carries them.
    """

    def sign_units(hashes: np.ndarray, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The band hashes and keys of all units one after another, and how many each unit has."""
        grams, owner = ngrams(hashes, units, n)
        if exact is None:
            signs = band_hashes(grams, owner, bands, rows)
            return signs.ravel(), np.full(len(signs), bands)
        order = np.lexsort((grams, owner))
        grams, owner = grams[order], owner[order]
        new = np.append(True, (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1]))
        grams, owner = grams[new], np.unique(owner[new], return_inverse=True)[1]
        sizes = np.bincount(owner)
        # Sets that are similar to a small one may be somewhat larger, and have both.
        small, large = sizes <= SMALL_SET / exact, sizes > SMALL_SET
        keys, of = pair_keys(grams[small[owner]], sizes[small], exact)
        signs = band_hashes(grams[large[owner]], owner[large[owner]], bands, rows)
        of = np.concatenate((np.flatnonzero(small)[of], np.repeat(np.flatnonzero(large), bands)))
        return np.concatenate((keys, signs.ravel()))[np.argsort(of, kind="stable")], np.bincount(of, minlength=len(sizes))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, data, offsets in text_blocks(batch.column(1)):
                found = words(data, offsets)
                if not len(found.hashes):
                    continue
                units = split(data, offsets, found)
                first = np.flatnonzero(np.diff(units, prepend=units[0] - 1))
                last = np.append(first[1:], len(units))
                keep = last - first >= least_words
                if not keep.any():
                    continue
                nodes = span_hashes(found.hashes, first, last)
                new = np.zeros(len(nodes), dtype=bool)
                new[np.flatnonzero(keep)[np.unique(nodes[keep], return_index=True)[1]]] = True
                used = np.repeat(new, last - first)
                signs, signed = sign_units(found.hashes[used], units[used])
                counts = np.zeros(len(nodes), dtype=np.int64)
                counts[new] = signed
                first, last, nodes = first[keep], last[keep], nodes[keep]
                ends = np.concatenate(([0], np.cumsum(counts[keep])))
                starts = found.starts[first] - offsets[found.rows[first]]
                yield pa.record_batch(
                    [
                        pa.array(ids[row + found.rows[first]], pa.int64()),
                        pa.array(starts, pa.int32()),
                        pa.array(found.ends[last - 1] - offsets[found.rows[first]], pa.int32()),
                        pa.array(nodes.view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(signs.view(np.int64))),
                    ],
                    names=["doc_id", "start", "end", "node", "bands"],
                )

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(sign, UNIT)


def candidate_components(units: DataFrame) -> DataFrame:
    """(node, root) of the nodes that share a band hash with another node, directly or through others."""
    # A window needs one shuffle of the bands, by far the most rows of all, where a grouping and a join need two.
    hub = F.min("node").over(Window.partitionBy("band"))
    edges = units.select("node", F.explode("bands").alias("band")).withColumn("hub", hub).where("node <> hub")
    return connected_components(edges.select(F.col("node").alias("a"), F.col("hub").alias("b")))


def with_grams(spans: DataFrame, docs: DataFrame, n: int) -> DataFrame:
    """``spans`` (doc_id, start, end, node, ...) with the sorted distinct n-gram hashes of each span, as bytes.

    A span whose words do not give its node belongs to another row of the same ``doc_id`` and is left out.
    """
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct(*[c for c in spans.columns if c != "doc_id"])).alias("spans"))
    joined = docs.select("doc_id", "text").join(spans, "doc_id").select("text", "spans")
    kind = joined.schema["spans"].dataType.elementType
    names = [f.name for f in kind if f.name not in ("start", "end")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, found in zip(batch.column(0), batch.column(1), strict=True):
                data = (text.as_py() or "").encode()
                out = []
                for span in found.as_py():
                    part = np.frombuffer(data[span["start"] : span["end"]], dtype=np.uint8)
                    w = words(part, np.array([0, len(part)])).hashes
                    whole = span_hashes(w, np.array([0]), np.array([len(w)])).view(np.int64)[0]
                    if len(w) and whole == span["node"]:
                        grams = np.unique(ngrams(w, np.zeros(len(w), dtype=np.int64), n)[0])
                        out.append({k: span[k] for k in names} | {"grams": grams.tobytes()})
                if out:
                    yield pa.RecordBatch.from_pylist(out, schema)

    plain = {"bigint": pa.int64(), "int": pa.int32()}
    schema = pa.schema([(k, plain[kind[k].dataType.simpleString()]) for k in names] + [("grams", pa.binary())])
    return joined.mapInArrow(cut, ", ".join(f"{k} {kind[k].dataType.simpleString()}" for k in names) + ", grams binary")


def similar_pairs(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which of the given sorted sets have a Jaccard similarity of ``threshold`` or more, as a square matrix."""
    sizes = np.array([len(s) for s in sets])
    grams, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = count[column] > 1
    owner, column = owner[shared], np.cumsum(count > 1)[column[shared]] - 1
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float64)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, GRAM_SLICE):
        part = slice(*np.searchsorted(column, (low, low + GRAM_SLICE)))
        has = np.zeros((len(sets), min(GRAM_SLICE, int(column[-1]) + 1 - low)), dtype=np.float32)
        has[owner[part], column[part] - low] = 1
        common += has @ has.T
    return common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-9


def _compare(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links and local root of each node of one pair of blocks; within one block its own pairs count, else the cross pairs."""
    near = similar_pairs([np.frombuffer(g, dtype=np.uint64) for g in rows["grams"]], threshold)
    np.fill_diagonal(near, False)
    block = rows["block"].to_numpy()
    if (rows["low"] != rows["high"]).iloc[0]:
        near &= block[:, None] != block[None, :]
    root = np.arange(len(rows))
    while True:  # the least neighbour's root, until nothing changes
        least = np.where(near, root[None, :], len(rows)).min(axis=1)
        new = np.minimum(root, least)
        new = new[new]
        if (new == root).all():
            break
        root = new
    node = rows["node"].to_numpy()
    return pd.DataFrame({"node": node, "links": near @ rows["copies"].to_numpy(), "root": node[root]})


def verified_links(members: DataFrame, threshold: float) -> DataFrame:
    """Per node its number of linked units and the root of its class.

    ``members``: node, component, copies (units with these words) and grams. A component of more than ``BLOCK_NODES``
    nodes is dealt into blocks by hash, and every pair of blocks is compared by itself.
    """
    members = stored(members)
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_NODES).cast("int").alias("blocks"))
    placed = members.join(stored(sizes), "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Small components share a call; how many depends on the number of blocks alone.
    work = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(32 * parts))).otherwise(
        F.xxhash64("component", "low", "high")
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        # A node whose document is stored twice comes twice.
        parts = rows.drop_duplicates(["component", "low", "high", "node"]).groupby(["component", "low", "high"])
        return pd.concat([_compare(part, threshold) for _, part in parts])

    found = placed.select("component", "low", "high", "block", "node", "copies", "grams", work.alias("work"))
    found = stored(found.groupBy("work").applyInPandas(compare, "node long, links long, root long"))
    classes = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")).distinct())
    return found.groupBy("node").agg(F.sum("links").alias("links")).join(classes, "node")


def near_duplicates(docs: DataFrame, units: DataFrame, n: int, threshold: float) -> DataFrame:
    """(doc_id, start, end, links, class) of every unit that has a copy or a near copy.

    ``units`` come from :func:`signed_units` over ``docs`` and should be stored. ``links`` counts the other units at
    ``threshold`` or above; ``class`` names the component of links.
    """
    # Without the band hashes, which are the largest part of a unit and are read from the units themselves.
    nodes = stored(units.groupBy("node").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "end")).alias("at")))
    candidates = candidate_components(units)
    chosen = nodes.join(candidates.withColumnRenamed("root", "component"), "node")
    members = with_grams(chosen.select("at.*", "node", "component", "copies"), docs, n)
    linked = verified_links(members, threshold)
    own = nodes.join(linked, "node", "left").select(
        "node",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("root", "node").alias("class"),
    )
    # Stored, so that Spark can split the join where thousands of units are copies of one node.
    return units.select("doc_id", "start", "end", "node").join(stored(own.where("links > 0")), "node").drop("node")
