"""Benchmark decontamination: questions are found word for word, and by templates even with other numbers, names and units.

In a template numbers, units and names become typed placeholders. Windows of words and of template words are hash-joined
between benchmark and documents, and the windows of one occurrence must fill each placeholder of the item with one and the
same value.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.storage import table
from stockpulse.llm.words import ngrams, text_blocks, words

#: Words per window, and how many of them must be plain words where others are placeholders.
WINDOW = 8
LEAST_PLAIN = 4
#: An item of fewer words, such as "Yes.", is only found where it is a whole line or text.
LEAST_INSIDE = 5
#: An occurrence counts if it shows this share of an item's windows.
SHARE = 0.5
#: Bits of the filter that keeps most document windows out of the join; the join decides.
FILTER_BITS = 24
#: Units that may follow a number.
UNITS = """% percent cm mm m km kg g mg lb lbs oz l ml inch inches foot feet ft yard yards mile miles litre litres liter
liters metre metres meter meters gram grams kilogram kilograms ton tons second seconds minute minutes hour hours day days
week weeks month months year years dollar dollars euro euros cent cents pound pounds degree degrees mph kmh"""

#: Words that often start a sentence and are no names, in English, German, French and Spanish.
OPENERS = """a about after all also although an and any are as assume at because before both but by calculate can choose compute
consider could determine did do does during each estimate evaluate every explain express few find first for from give given
had has have he her here his how i if in into is it its let list many more most my name no not now of on once one only or our
please prove she should show simplify since so solve some state suppose that the their then there these they this those
though through to under until was we were what when where whether which while who whom whose why will with would write yes
yet you your
aber als alle am an auf aus bei berechne bestimme da das dass dem den der des die dies diese dieser dieses doch du durch ein
eine einem einen einer er es finde für hat ich ihr im in ist jede jeder jedes kann man mit nach nenne nicht nun nur ob oder
seit sie sind so und unter viele vom von vor wann warum was welche welcher welches wenn wer wie wieviel wir wird wo zu zum zur
au aux avec calculez ce ces cette chaque combien comme comment dans de des donc du elle elles en est et il ils je la le les
leur lorsque mais nous on où par pendant plusieurs pour pourquoi quand que quel quelle quelles quels qui sans selon si son
sur trouvez tu un une vous
al antes aunque cada calcula como con cuando cuál cuáles cuándo cuánto cuánta cuántos cuántas cómo de del desde después donde
dónde el ella ellos en encuentra entre es esta este esto hay la las los más no nosotros para pero por porque qué quién quiénes
se según si sin sobre su sus también tras un una uno y ya yo"""

NUMBER, NAME, UNIT = (np.uint64(k) for k in (0x517CC1B727220A95, 0x2545F4914F6CDD1D, 0x5851F42D4C957F2D))
#: ``form`` tells whether a window is of literal words (0), of a template with the names inside sentences (1), or of one with
#: those that start a sentence as well (2).
WINDOWS = "id long, form int, size int, at int, window long, slots array<long>"
_FORM = np.array([0, 0x6A09E667F3BCC908, 0x3C6EF372FE94F82B], dtype=np.uint64)

_UPPER, _LOWER = (np.array([test(chr(k)) for k in range(1 << 16)]) for test in (str.isupper, str.islower))


def _word_hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return words(data, np.array([0, len(data)])).hashes


def _letters(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(code point, bytes) of the UTF-8 letter at each place; 0 for those of four bytes, which know no capitals."""
    padded = np.append(data, [0, 0, 0]).astype(np.int32)
    at = np.minimum(at, len(data))
    one, two, three = padded[at], padded[at + 1] & 63, padded[at + 2] & 63
    size = 1 + (one >= 0xC0) + (one >= 0xE0) + (one >= 0xF0)
    return np.select([size == 1, size == 2, size == 3], [one, (one & 31) << 6 | two, (one & 15) << 12 | two << 6 | three], 0), size


@dataclass
class Template:
    """Literal hash, row and line of each word, and for both templates its hash there and whether it is a placeholder."""

    values: np.ndarray
    rows: np.ndarray
    lines: np.ndarray
    forms: list[tuple[np.ndarray, np.ndarray]]


def template_words(data: np.ndarray, offsets: np.ndarray) -> Template:
    """The words of a block of texts; the parts of 1,250.75 are one number."""
    found = words(data, offsets)
    if not len(found.hashes):
        return Template(found.hashes, found.rows, found.rows, [])
    digits = np.concatenate(([0], np.cumsum((data >= 48) & (data < 58))))
    number = digits[found.ends] - digits[found.starts] == found.ends - found.starts
    gap = data[np.maximum(found.starts - 1, 0)]
    joined = np.concatenate(([False], number[1:] & number[:-1] & (found.starts[1:] - found.ends[:-1] == 1)))
    joined &= np.isin(gap, (44, 46)) & np.concatenate(([False], found.rows[1:] == found.rows[:-1]))
    stops = np.concatenate(([0], np.cumsum(np.isin(data, (10, 33, 46, 58, 63)))))
    after = np.concatenate(([False], (stops[found.starts[1:]] == stops[found.ends[:-1]]) & (found.rows[1:] == found.rows[:-1])))
    first, size = _letters(data, found.starts)
    second, _ = _letters(data, found.starts + size)
    name = _UPPER[first] & _LOWER[second] & (found.ends - found.starts > size)
    unit = np.concatenate(([False], number[:-1])) & np.isin(found.hashes, _UNIT_HASHES) & after
    kept = np.flatnonzero(~joined)
    part = np.arange(len(joined)) - kept[np.cumsum(~joined) - 1]
    values = np.add.reduceat(found.hashes * (2 * part + 1).astype(np.uint64), kept)
    opens = name & ~after
    opens[opens] = ~np.isin(found.hashes[opens], _OPENER_HASHES)
    forms = []
    for names in (name & after, name & after | opens):
        template = np.where(number, NUMBER, np.where(unit, UNIT, np.where(names, NAME, found.hashes)))
        forms.append((template[kept], (number | names | unit)[kept]))
    lines = np.concatenate(([0], np.cumsum(data == 10)))[found.starts[kept]] + found.rows[kept]
    return Template(values, found.rows[kept], lines, forms)


_UNIT_HASHES, _OPENER_HASHES = _word_hashes(UNITS), _word_hashes(OPENERS)


def template_windows(texts: DataFrame, bits: bytes | None = None, sizes: Sequence[int] = ()) -> DataFrame:
    """Windows of ``texts`` (id, text): form, words, place, hash and values of the placeholders.

    A text of fewer than ``WINDOW`` words has one window of all its words. With ``bits``, only windows in that filter are
    returned, and all windows of the smaller ``sizes`` are looked for as well.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = None if bits is None else np.frombuffer(bits, dtype=np.uint8)
        for batch in batches:
            ids = batch.column(0)
            for row, data, offsets in text_blocks(batch.column(1)):
                found = template_words(data, offsets)
                rows, literal = found.rows, (found.values, np.zeros(len(found.rows), dtype=bool))
                if not len(rows):
                    continue
                border = np.concatenate(([True], np.diff(found.lines) > 0, [True]))
                for (form, (template, slot)), most in product(enumerate([literal, *found.forms]), [WINDOW, *sizes]):
                    windows, owner = ngrams(template, rows, most)
                    windows = windows ^ _FORM[form]
                    at = np.arange(len(owner)) - np.searchsorted(owner, owner)
                    start = np.searchsorted(rows, owner) + at
                    end = np.minimum(start + most, np.searchsorted(rows, owner, "right"))
                    keep = np.ones(len(owner), dtype=bool) if most == WINDOW else end - start == most
                    if most < LEAST_INSIDE:
                        lines = found.lines[end - 1] == found.lines[start]
                        keep &= border[start] & border[end] & lines
                    filled = np.concatenate(([0], np.cumsum(slot)))
                    if form:
                        keep &= (end - start) - (filled[end] - filled[start]) >= np.minimum(LEAST_PLAIN, end - start)
                    if wanted is not None:
                        place = (windows >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                        keep &= (wanted[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
                    keep = np.flatnonzero(keep)
                    if not len(keep):
                        continue
                    held = np.concatenate(([0], np.cumsum(filled[end[keep]] - filled[start[keep]])))
                    inside = found.values[slot].view(np.int64)
                    parts = [inside[filled[a] : filled[b]] for a, b in zip(start[keep], end[keep], strict=True)]
                    yield pa.record_batch(
                        [
                            ids.take(pa.array(row + owner[keep])),
                            pa.array(np.full(len(keep), form), pa.int32()),
                            pa.array((end - start)[keep], pa.int32()),
                            pa.array(at[keep], pa.int32()),
                            pa.array(windows[keep].view(np.int64)),
                            pa.ListArray.from_arrays(pa.array(held, pa.int32()), pa.array(np.concatenate([*parts, inside[:0]]))),
                        ],
                        names=["id", "form", "size", "at", "window", "slots"],
                    )

    return texts.mapInArrow(find, WINDOWS)


def _filter_bits(windows: DataFrame) -> bytes:
    """One bit per hash prefix of ``windows``: 2^``FILTER_BITS`` bits, however large the benchmark is."""
    size = 1 << 15
    place = windows.select(F.shiftrightunsigned("window", 64 - FILTER_BITS).alias("place"))
    found = place.selectExpr(f"place div {size} part", f"place % {size} bit")
    out = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    for r in found.groupBy("part").agg(F.expr("bitmap_construct_agg(bit)").alias("bits")).collect():
        out[r.part * size // 8 : (r.part + 1) * size // 8] = np.frombuffer(bytes(r.bits), dtype=np.uint8)
    return out.tobytes()


def contaminated(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """(doc_id, item_id, share) for each document of ``docs`` (doc_id, text) that holds an item of ``benchmark``.

    ``benchmark`` has item_id and text. ``share`` is the part of the item's windows found in one occurrence, word for
    word or by one of its templates, whichever is more. An item of fewer than ``WINDOW`` words is one window, which may
    stand anywhere in a document, or must be a whole line if it has fewer than ``LEAST_INSIDE`` words. Where fewer than ``LEAST_PLAIN`` plain words surround the placeholders, only literal
    words count. Items without words, null texts and null ids give no rows; repeated rows and equal ids count once.
    """
    items = template_windows(benchmark.where("item_id is not null").select(F.col("item_id").cast("long").alias("id"), "text").distinct())
    items = items.groupBy("id", "form", "size", "at", "window").agg(F.min("slots").alias("slots"))
    sizes = items.groupBy("id", "form").agg(F.count_distinct("at").alias("windows"))
    short = sorted(r["size"] for r in items.where(F.col("size") < WINDOW).select("size").distinct().collect())
    named = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), "text")
    seen = template_windows(named, _filter_bits(items), short)
    hits = seen.select(F.col("id").alias("doc_id"), F.col("at").alias("doc_at"), "window", F.col("slots").alias("doc_slots")).join(
        items.drop("size").withColumnRenamed("id", "item_id"), "window"
    )
    occurrence = ["doc_id", "item_id", "form", "shift"]
    hits = hits.withColumn("shift", F.col("doc_at") - F.col("at"))
    pairs = F.explode_outer(F.arrays_zip(F.col("slots").alias("want"), F.col("doc_slots").alias("got")))
    filled = hits.select(*occurrence, "at", pairs.alias("pair"))
    whole = filled.groupBy(*occurrence).agg(
        F.count_distinct("at").alias("found"),
        F.count_distinct("pair.want").alias("wanted"),
        F.count_distinct("pair.want", "pair.got").alias("fillings"),
    )
    whole = whole.where("fillings = wanted").join(sizes.withColumnRenamed("id", "item_id"), ["item_id", "form"])
    whole = whole.withColumn("share", F.col("found") / F.col("windows")).where(F.col("share") >= share)
    return whole.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    return docs.join(contaminated(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the ``documents`` table."""
    return contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
