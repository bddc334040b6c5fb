"""SentencePiece encoding and decoding as shortest paths through a weighted transducer.

A model file is compiled into arcs: the normaliser writes blanks as U+2581 and
puts one in front, each piece reads its characters and writes its id, and a
character without a piece writes its bytes. Composing the transducer with a
text gives a lattice, and the shortest path in the tropical semiring is the
encoding.

* Unigram models weigh each piece by its negative score.
* Byte-pair models weigh every arc 0 and allow a piece after another only if
  merging the two together leaves them apart (otherwise the weight is
  infinite). Exactly one path stays finite, the one that merging finds.

Where no piece of the model can read across, texts are cut into words; these
are composed one by one, and a word met again is looked up.

Defined results: a missing or empty text has no ids and decodes to the empty
text; U+2581 in a text decodes to a blank, as in the library.
"""

from __future__ import annotations

import os
import re
from itertools import chain
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from parcelworks.functions.workers import ship_by_value
from parcelworks.llm.texts import byte_slices, kept_in_worker, read_table, text_of

MARK = "▁"
MODEL = "piece_bpe_32k.model"
ENCODED = "doc_id long, ids array<int>, n_tokens long, restored boolean"
KNOWN_WORDS = 1_000_000


class PieceTransducer:
    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        spec = ModelProto.FromString(model)
        if spec.normalizer_spec.precompiled_charsmap or spec.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models that keep their text as it is can be decoded exactly")
        self.merges = spec.trainer_spec.model_type == 2
        self.prefix = MARK if spec.normalizer_spec.add_dummy_prefix else ""
        library = SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, int] = {}
        self.score: dict[str, float] = {}
        self.written: list[bytes] = []
        self.byte_ids = [0] * 256
        for i in range(library.get_piece_size()):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                self.byte_ids[int(piece[3:-1], 16)] = i
                self.written.append(bytes([int(piece[3:-1], 16)]))
            elif library.is_control(i) or library.is_unknown(i) or library.is_unused(i):
                self.written.append(b"")
            else:
                self.ids[piece] = i
                self.score[piece] = library.get_score(i)
                self.written.append(piece.replace(MARK, " ").encode())
        self.longest = max(map(len, self.ids))
        self.reach: dict[str, int] = {}  # the longest piece that starts with these two characters
        for piece in self.ids:
            self.reach[piece[:2]] = max(self.reach.get(piece[:2], 1), len(piece))
        self.unknown = 10 - min(self.score.values())
        self.words = self._word_pattern()
        self.history: dict[str, tuple | None] = {}
        self.apart: dict[tuple[str, str], bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}

    def _word_pattern(self) -> re.Pattern:
        """Splits a text where no piece can read across: before blanks, around line feeds, and after a word's last letter."""
        if any(MARK in piece.lstrip(MARK) or "\n" in piece for piece in self.ids):
            return re.compile(r"(?s).+")
        joined = {m for piece in self.ids for m in re.findall(rf"(?<=\w)[^\w{MARK}]", piece)}
        rest = f"(?:[{re.escape(''.join(sorted(joined)))}][^{MARK}\n]*)?" if joined else ""
        return re.compile(rf"{MARK}*[^\w{MARK}\n]*\w+{rest}|{MARK}*[^\w{MARK}\n]+|{MARK}+|\n")

    def _merged(self, piece: str) -> tuple | None:
        """Merges that build ``piece`` from characters: each one's score and the outermost symbols after it."""
        if piece not in self.history:
            symbols, steps = list(piece), [(0.0, piece[0], piece[-1])]
            while len(symbols) > 1:
                best, at = max((self.score.get(a + b, float("-inf")), -i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])))
                if best == float("-inf"):
                    break
                symbols[-at : 2 - at] = [symbols[-at] + symbols[1 - at]]
                steps.append((best, symbols[0], symbols[-1]))
            self.history[piece] = tuple(steps) if len(symbols) == 1 else None
        return self.history[piece]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging both pieces' characters together never joins a symbol across their border.

        At the start of a word, where ``left`` is empty: whether merging makes ``right`` at all.
        """
        key = left, right
        if not left or self._merged(right) is None:
            self.apart[key] = self._merged(right) is not None
        elif key not in self.apart:
            a, b, i, j = self._merged(left), self._merged(right), 0, 0
            while True:
                across = self.score.get(a[i][2] + b[j][1])
                next_a = a[i + 1][0] if i + 1 < len(a) else float("-inf")
                next_b = b[j + 1][0] if j + 1 < len(b) else float("-inf")
                if across is not None and across > next_a and across >= next_b:
                    self.apart[key] = False
                    break
                if next_a == next_b == float("-inf"):
                    self.apart[key] = True
                    break
                if next_a >= next_b:
                    i += 1
                else:
                    j += 1
        return self.apart[key]

    def _finite_path(self, word: str) -> list[str]:
        """The one path of finite weight through a byte-pair lattice, trying long pieces first."""
        ids, reach, known_fit, stay_apart = self.ids, self.reach.get, self.apart.get, self._stay_apart
        path: list[str] = []
        closed: set[tuple[int, str]] = set()  # arcs after which no path goes on
        start, size, left = 0, len(word), ""
        end = reach(word[:2], 1)
        while start < size:
            while end > start:
                arc = word[start:end]
                if arc in ids or end == start + 1:
                    fits = known_fit((left, arc))
                    if fits is None:
                        fits = stay_apart(left, arc)
                    if fits and (not closed or (start, arc) not in closed):
                        break
                end -= 1
            if end > start:
                path.append(arc)
                left, start = arc, end
                end = min(size, start + reach(word[start : start + 2], 1))
            else:
                arc = path.pop()
                start -= len(arc)
                closed.add((start, arc))
                left = path[-1] if path else ""
                end = start + len(arc) - 1
        return path

    def _cheapest_path(self, word: str) -> list[str]:
        """The path of least weight through a unigram lattice."""
        cost, last = [0.0], [""]
        for end in range(1, len(word) + 1):
            arcs = [word[start:end] for start in range(max(0, end - self.longest), end)]
            total, piece = min(
                (cost[end - len(arc)] + (-self.score[arc] if arc in self.ids else self.unknown), arc)
                for arc in arcs
                if arc in self.ids or len(arc) == 1
            )
            cost.append(total)
            last.append(piece)
        path, end = [], len(word)
        while end:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def _shortest_path(self, word: str) -> tuple[int, ...]:
        path = self._finite_path(word) if self.merges else self._cheapest_path(word)
        return tuple(
            i for piece in path for i in ((self.ids[piece],) if piece in self.ids else [self.byte_ids[b] for b in piece.encode()])
        )

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        words = self.words.findall(self.prefix + text.replace(" ", MARK))
        new = set(words).difference(self.known)
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            new = set(words)
        for word in new:
            self.known[word] = self._shortest_path(word)
        return list(chain.from_iterable(map(self.known.__getitem__, words)))

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "replace")
        return text[len(self.prefix) :] if text.startswith(" ") else text


def model_bytes(path: str | None = None) -> bytes:
    """A model file's content; by default the byte-pair model in the folder TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)).read_bytes()


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Each document's piece ids, their number, and whether decoding them gives the text back."""

    def run(batches):
        import numpy as np
        import pyarrow as pa

        transducer = kept_in_worker("pieces", model, PieceTransducer)
        for part in byte_slices(batches, "text"):
            texts = part.column("text").to_pylist()
            ids, restored = [], []
            for text in texts:
                own = transducer.encode(text)
                restored.append(transducer.decode(own) == text.replace(MARK, " "))
                ids.append(np.array(own, np.int32))
            sizes = np.array([len(x) for x in ids], np.int64)
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.ListArray.from_arrays(offsets, np.concatenate(ids)), pa.array(sizes), pa.array(restored)],
                ["doc_id", "ids", "n_tokens", "restored"],
            )

    return docs.select("doc_id", text_of(docs).alias("text")).mapInArrow(run, ENCODED)


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """The text behind each row's ``ids``; missing ids give the empty text."""

    def run(batches):
        import pyarrow as pa

        transducer = kept_in_worker("pieces", model, PieceTransducer)
        for batch in batches:
            texts = [transducer.decode(ids or []) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encode_texts(read_table(spark, tables_dir, "documents"), model_bytes())


ship_by_value(__name__)
