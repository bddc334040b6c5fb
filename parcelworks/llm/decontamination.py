"""Benchmark decontamination: find test items inside documents, allowing a few edits.

An item may differ from the document by ``error_rate`` of its length. With k
edits allowed, at least one of k + 1 pieces of the item is untouched, so every
leak shows an exact piece. An Aho-Corasick automaton of all pieces reads each
text once, and Myers' bit-parallel edit distance confirms the item around each
piece found.

Case of A-Z and the kind of white space are ignored. Items are a stated query
set: they are taken in blocks of bounded size, each of which reads the
documents once.

Defined results: missing or empty texts and items match nothing; equal items
are reported each; overlapping hits give one row per document and item, the
closest, then the first; empty tables give an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from parcelworks.functions.workers import ship_by_value
from parcelworks.llm.texts import byte_slices, read_table, text_of

ERROR_RATE = 0.08
BLOCK_CHARS = 2_000_000
FOUND = "doc_id long, item_id long, start long, end long, distance int"


def _fold(text: str) -> str:
    """Lower case and plain blanks, one character for each of the text's."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    for space in "\n\t\r\x0b\x0c":
        low = low.replace(space, " ")
    return low


def edit_distance_within(masks: dict[str, int], size: int, window: str, from_start: bool = False) -> tuple[int, int]:
    """The least edit distance of the pattern to any substring of ``window``, and that substring's end.

    Myers' column vectors: one bit for each pattern character, one step for
    each window character. ``from_start`` holds the substring to the window's
    first character.
    """
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down = full, 0
    score = best = size
    end = 0
    for i, char in enumerate(window, 1):
        same = masks.get(char, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rise = down | (full & ~(diagonal | up))
        fall = up & diagonal
        if rise & top:
            score += 1
        elif fall & top:
            score -= 1
        rise = (rise << 1 | from_start) & full
        up = (fall << 1 & full) | (full & ~(diagonal | rise))
        down = rise & diagonal
        if score < best:
            best, end = score, i
    return best, end


def _masks(pattern: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for i, char in enumerate(pattern):
        masks[char] = masks.get(char, 0) | 1 << i
    return masks


class ItemMatcher:
    """The pieces of a block of items as one automaton, with what confirming an item needs."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        import ahocorasick

        self.items = [(item_id, _fold(text), int(len(text) * error_rate)) for item_id, text in items if text]
        self.masks: dict[int, tuple[dict, dict]] = {}
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[start:end], []).append((n, start))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, (len(piece), places))
        if pieces:
            self.pieces.make_automaton()

    def _confirm(self, n: int, text: str, start: int) -> tuple[int, int, int] | None:
        """Distance, start and end of item ``n`` near ``start``, if within its budget."""
        _, item, budget = self.items[n]
        size = len(item)
        if start >= 0 and text.startswith(item, start):
            return 0, start, start + size
        if n not in self.masks:
            self.masks[n] = _masks(item), _masks(item[::-1])
        forward, backward = self.masks[n]
        low = max(0, start - budget)
        distance, end = edit_distance_within(forward, size, text[low : start + size + budget])
        if distance > budget:
            return None
        end += low
        _, length = edit_distance_within(backward, size, text[max(0, end - size - budget) : end][::-1], from_start=True)
        return distance, end - length, end

    def find(self, text: str) -> dict[int, tuple[int, int, int]]:
        """For each item found its distance, start and end in ``text``."""
        best: dict[int, tuple[int, int, int]] = {}
        if not self.items or not text:
            return best
        folded = _fold(text)
        tried: dict[int, set[int]] = {}
        for last, (length, places) in self.pieces.iter(folded):
            for n, offset in places:
                start = last + 1 - length - offset
                seen = tried.setdefault(n, set())
                if start in seen:
                    continue
                seen.add(start)
                if n in best and best[n][0] == 0:
                    continue
                if (hit := self._confirm(n, folded, start)) and (n not in best or hit < best[n]):
                    best[n] = hit
        return best


def _item_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for item_id, text in benchmark.select("item_id", text_of(benchmark)).toLocalIterator():
        if size + len(text) > block_chars and block:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    yield block


def find_items(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Every benchmark item found in every document: its place in code points and its edit distance."""
    texts = docs.select("doc_id", text_of(docs).alias("text"))

    def search(items: list[tuple[int, str]]):
        def run(batches):
            import pyarrow as pa

            matcher = ItemMatcher(items, error_rate)
            schema = pa.schema(
                [("doc_id", pa.int64()), ("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("distance", pa.int32())]
            )
            for part in byte_slices(batches, "text"):
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    for n, (distance, start, end) in matcher.find(text).items():
                        rows.append((doc_id, matcher.items[n][0], start, end, distance))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), schema)], schema=schema)

        return run

    found = None
    for items in _item_blocks(benchmark, block_chars):
        part = texts.mapInArrow(search(items), FOUND)
        found = part if found is None else found.unionAll(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    return docs.join(find_items(docs, benchmark, error_rate).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


ship_by_value(__name__)
