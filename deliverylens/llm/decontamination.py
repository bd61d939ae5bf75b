"""Finding passages of test sets in training documents with suffix arrays.

Documents are taken in shards of some megabytes. Each shard gets a suffix array: the
places of its words, sorted by the words that follow. Every suffix of every test
item is found in it by binary search, apart from places where the words before (or
after) are the same, too. What is left are the two ends of each longest verbatim match,
so words that repeat make no more work than matches. A document never leaves its task.

A place is left out of the array only if fewer words of the test set follow in a row
than the shortest match has, so nothing that could match is missing.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverylens.llm.words import split_words

#: Consecutive words that make a match; an item with fewer words matches as a whole.
WINDOW = 10
#: Bytes of text in a shard.
SHARD_BYTES = 4_000_000
#: Bytes of test items that a worker looks for at once, about 20 times as many when laid
#: out; larger test sets, and larger items, are cut into parts.
MAX_ITEM_BYTES = 8_000_000

MATCH = pa.struct([("item_id", pa.string()), ("item_word", pa.int64()), ("doc_word", pa.int64()), ("n_words", pa.int64())])
RESULT = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("matches", pa.list_(MATCH))])
RESULT_DDL = (
    "struct<n_words: long, n_hit: long, "
    "matches: array<struct<item_id: string, item_word: long, doc_word: long, n_words: long>>>"
)


#: Stands for the word before an item's first and after its last; no text has it.
NO_WORD = 0xFFFFFFFF


def _keys(numbers: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` word numbers from each place on, as byte strings that sort like them."""
    padded = np.concatenate([numbers, np.zeros(width, numbers.dtype)])
    rows = np.lib.stride_tricks.sliding_window_view(padded, width)[at].astype(">u4")
    return np.ascontiguousarray(rows).view(f"S{4 * width}").ravel()


@dataclass
class TestItems:
    """The suffixes of all test items that a match can start with."""

    numbers: dict[bytes, int]  # of the items' words, from 1
    ids: list[str]
    skipped: list[int]  # words of each item that stand in other parts before this one
    item: np.ndarray  # of each suffix: its item,
    place: np.ndarray  # the word it starts with,
    length: np.ndarray  # the words that must match,
    before: np.ndarray  # the word before them,
    after: np.ndarray  # the word after them,
    low: np.ndarray  # and the range of keys that start with them
    high: np.ndarray
    window: int


def prepare_items(items: list[tuple[str, bytes, int]], window: int = WINDOW) -> TestItems:
    """Number the words of (id, text in UTF-8, words left out before it) and lay out the suffixes."""
    split = [(name, words, skipped) for name, text, skipped in items if (words := split_words(text))]
    numbers: dict[bytes, int] = {}
    for _, words, _ in split:
        for word in words:
            numbers.setdefault(word, len(numbers) + 1)
    lengths = np.array([len(words) for _, words, _ in split], np.int64)
    starts = np.cumsum(lengths) - lengths
    suffixes = np.maximum(lengths - window, 0) + 1
    item = np.repeat(np.arange(len(split)), suffixes)
    place = np.arange(len(item)) - np.repeat(np.cumsum(suffixes) - suffixes, suffixes)
    length = np.minimum(lengths, window)[item]
    flat = np.array([numbers[word] for _, words, _ in split for word in words], np.int64)
    keys = _keys(flat, starts[item] + place, window)
    rows = keys.view(">u4").reshape(-1, window)
    beyond = np.arange(window) >= length[:, None]
    low, high = (np.where(beyond, end, rows).astype(">u4").view(keys.dtype).ravel() for end in (0, 0xFFFFFFFF))
    first, last = place == 0, place + length == lengths[item]
    before = np.where(first, NO_WORD, flat[starts[item] + place - 1]) if len(flat) else place
    after = np.where(last, NO_WORD, flat[np.minimum(starts[item] + place + length, len(flat) - 1)]) if len(flat) else place
    ids, skipped = [name for name, _, _ in split], [skipped for _, _, skipped in split]
    return TestItems(numbers, ids, skipped, item, place, length, before, after, low, high, window)


def _ends(items: TestItems, keys: np.ndarray, places: np.ndarray, beside: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Where suffixes occur in a text with another word ``beside`` them than their ``own``.

    Returns rows of suffix and place, ordered by item, distance from it and place.
    """

    def with_word(keys: np.ndarray, word: np.ndarray) -> np.ndarray:
        both = np.empty((len(keys), items.window + 1), ">u4")
        both[:, :-1], both[:, -1] = keys.view(">u4").reshape(-1, items.window), word
        return both.view(f"S{4 * items.window + 4}").ravel()

    sorted_keys = with_word(keys, beside)
    order = np.argsort(sorted_keys, kind="stable")
    sorted_keys, places = sorted_keys[order], places[order]
    # The two ranges to each side of the places that go on with the suffix's own word.
    first = np.searchsorted(sorted_keys, with_word(items.low, 0), "left")
    last = np.searchsorted(sorted_keys, with_word(items.high, NO_WORD), "right")
    same = [np.searchsorted(sorted_keys, with_word(items.low, own), side) for side in ("left", "right")]
    whole = own == NO_WORD
    begin = np.concatenate([first, np.where(whole, last, same[1])])
    size = np.concatenate([np.where(whole, last, same[0]), last]) - begin
    suffix = np.repeat(np.tile(np.arange(len(first)), 2), size)
    at = places[np.arange(len(suffix)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(begin, size)]
    order = np.lexsort((at, at - items.place[suffix], items.item[suffix]))
    return np.stack([suffix[order], at[order]])


def find_matches(items: TestItems, texts: list[bytes | None]) -> list[dict]:
    """For each text of one shard: its words, those inside a match, and the longest matches."""
    split = [split_words(text) for text in texts]
    out = [{"n_words": len(words), "n_hit": 0, "matches": []} for words in split]
    if not len(items.item):
        return out
    lengths = np.array([len(words) + 1 for words in split], np.int64)  # a 0 ends each text
    starts, number = np.cumsum(lengths) - lengths, items.numbers.get
    flat = np.fromiter((number(word, 0) for words in split for word in (*words, b"")), np.int64, int(lengths.sum()))

    known = np.where(flat == 0, np.arange(len(flat)), len(flat))
    run = np.minimum.accumulate(known[::-1])[::-1] - np.arange(len(flat))
    places = np.flatnonzero(run >= items.length.min())
    if not len(places):
        return out
    keys = _keys(flat, places, items.window)
    (suffix, at), (end_suffix, end) = (
        _ends(items, keys, places, flat[places - 1], items.before),
        _ends(items, keys, places, flat[np.minimum(places + items.window, len(flat) - 1)], items.after),
    )
    item, place, size = items.item[suffix], items.place[suffix], end - at + items.length[end_suffix]

    edges = np.zeros(len(flat) + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + size, -1)
    hit = np.add.reduceat(np.cumsum(edges[:-1]) > 0, starts, dtype=np.int64)
    doc = np.searchsorted(starts, at, "right") - 1
    for number in np.unique(doc).tolist():
        out[number]["n_hit"] = int(hit[number])
    for number, which, word, where, words in zip(*map(np.ndarray.tolist, (doc, item, place, at - starts[doc], size)), strict=True):
        match = {"item_id": items.ids[which], "item_word": items.skipped[which] + word, "doc_word": where, "n_words": words}
        out[number]["matches"].append(match)
    return out


class StoredItems:
    """A part of the test items that a worker keeps on disk and loads only while it looks for them."""

    def __init__(self, items: TestItems):
        self.data = pickle.dumps(items)

    def __setstate__(self, state: dict[str, bytes]) -> None:
        self.file = tempfile.TemporaryFile()
        self.file.write(state["data"])

    def load(self) -> TestItems:
        self.file.seek(0)
        return pickle.load(self.file)


def _pieces(text: bytes, window: int) -> Iterator[tuple[bytes, int]]:
    """A text in pieces of up to ``MAX_ITEM_BYTES``, each with the number of words before it.

    Pieces share ``window - 1`` words, so each window is whole in one of them.
    """
    if len(text) <= MAX_ITEM_BYTES:
        yield text, 0
        return
    words = split_words(text)
    first = held = 0
    for end, word in enumerate(words, 1):
        held += len(word) + 1
        if held > MAX_ITEM_BYTES and end - first > window:
            yield b" ".join(words[first:end]), first
            first = end - window + 1
            held = sum(len(word) + 1 for word in words[first:end])
    if first == 0 or len(words) - first >= window:
        yield b" ".join(words[first:]), first


def _item_parts(items: DataFrame, window: int) -> Iterator[list[tuple[str, bytes, int]]]:
    """The ids and texts of all items, in parts of about ``MAX_ITEM_BYTES``."""
    part, held = [], 0
    for name, text in items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.encode("text", "UTF-8")).toLocalIterator():
        for piece, skipped in _pieces(bytes(text or b""), window):
            if part and held + len(piece) + 64 > MAX_ITEM_BYTES:
                yield part
                part, held = [], 0
            part.append((name, piece, skipped))
            held += len(piece) + 64
    yield part


def _shards(texts: pa.Array) -> list[pa.Array]:
    shards, first, held = [], 0, 0
    for end, size in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist(), 1):
        held += size
        if held > SHARD_BYTES:
            shards.append(texts.slice(first, end - first))
            first, held = end, 0
    return [*shards, texts.slice(first)]


def _find_part(items: TestItems | StoredItems, shards: list[pa.Array]) -> list[dict]:
    loaded = items.load() if isinstance(items, StoredItems) else items
    return [row for shard in shards for row in find_matches(loaded, shard.to_pylist())]


def _merge(found: tuple[dict, ...]) -> dict:
    """What the parts of the test items found in one text; a word inside several matches counts once.

    A match that goes on from one piece of an item into the next is joined.
    """

    def distance(match: dict) -> tuple[str, int]:
        return match["item_id"], match["doc_word"] - match["item_word"]

    every = [match for each in found for match in each["matches"]]
    matches = []
    for match in sorted(every, key=lambda match: (*distance(match), match["doc_word"])):
        before = matches[-1] if matches else None
        if before and distance(before) == distance(match) and match["doc_word"] < before["doc_word"] + before["n_words"]:
            before["n_words"] = max(before["n_words"], match["doc_word"] + match["n_words"] - before["doc_word"])
        else:
            matches.append(match)
    n_hit = end = 0
    for first, size in sorted((match["doc_word"], match["n_words"]) for match in matches):
        n_hit += max(first + size - max(first, end), 0)
        end = max(end, first + size)
    return {"n_words": found[0]["n_words"], "n_hit": n_hit, "matches": matches}


def match_finder(items: DataFrame, window: int = WINDOW) -> Callable[[Column], Column]:
    """The function that finds passages of ``items`` (``item_id``, ``text``) in a text column.

    It returns ``n_words``, ``n_hit`` (words inside a match) and ``matches``: item,
    first word in the item and in the text, and length. A null text has no words. An
    item without words matches nothing; one without an id is reported as "".

    Up to ``MAX_ITEM_BYTES`` of items go to every worker as they are. More are cut into
    parts, which a worker loads one after the other for each batch of texts.
    """
    size = items.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    shared = []
    for rows in _item_parts(items, window):
        prepared = prepare_items(sorted(rows), window)
        shared.append(items.sparkSession.sparkContext.broadcast(prepared if size <= MAX_ITEM_BYTES else StoredItems(prepared)))

    @F.arrow_udf(RESULT_DDL)
    def find(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            shards = _shards(batch.cast(pa.binary()))
            found = [_find_part(part.value, shards) for part in shared]
            yield pa.array(found[0] if len(found) == 1 else map(_merge, zip(*found, strict=True)), RESULT)

    return find


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs``, all columns, that hold no passage of any item."""
    return docs.where(match_finder(items, window)(F.col("text"))["n_hit"] == 0)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each of the ``documents`` of a folder is in its ``benchmark``, and in which items."""
    find = match_finder(spark.read.parquet(f"{folder}/benchmark.parquet"))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", find(F.col("text")).alias("found"))
    items = F.array_sort(F.array_distinct(F.col("found.matches.item_id")))
    return docs.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
    )
