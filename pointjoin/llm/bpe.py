"""Byte-pair encoding of whole texts by dynamic programming over prefixes, and decoding.

Every prefix of a word has one encoding, and so one last token.  An automaton
over the vocabulary lists the tokens that end at each position; the last
token is the one that may follow the last token of the prefix before it.  Two
tokens may stand side by side if no merge of a part of the first with a part
of the second would have come before the merges that made them.  Following
the last tokens back from the end of a word gives exactly the tokens that
merging pair by pair gives, in time linear in the word's length.

Vocabulary files are those of the `tokenizers` library: a BPE model with an
end-of-word suffix over bytes, whose texts are normalised to NFC, lower-cased
and cut into words, with white space dropped.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.normalizers import NFC, Lowercase, Sequence
from tokenizers.pre_tokenizers import Split

from pointjoin.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
#: Words whose tokens a Python worker remembers, and the longest such word.
REMEMBERED, REMEMBERED_CHARS = 500_000, 48
_END = 0x400  # added to a character that ends a word
#: Scripts beyond Greek and Cyrillic, and separators that only Python counts as white space.
_UNUSUAL = regex.compile(r"[\x1c-\x1f\u0530-\u1fff\u2060-\U0010ffff]")


def _bytes_of_characters() -> dict[int, int]:
    """The byte that each printable character of a vocabulary file stands for."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = iter(range(256, 512))
    return {b if b in plain else next(others): b for b in range(256)}


class Encoder:
    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        ids = model["vocab"]
        names = {i: name for name, i in ids.items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.names = pa.array([names.get(i) for i in range(max(names) + 1)], pa.large_string())
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word_pattern = regex.compile(pattern)
        self.split = Split(Regex(pattern), "removed", invert=True)
        self.normalizer = Sequence([NFC(), Lowercase()])
        self.parts, self.rank, self.pair_rank = {}, {}, {}
        for k, (left, right) in enumerate(model["merges"]):
            whole = ids[left + right]
            self.parts[whole], self.rank[whole] = (ids[left], ids[right]), k
            self.pair_rank[ids[left], ids[right]] = k
        self.automaton, to_bytes = ahocorasick.Automaton(), _bytes_of_characters()
        for name, i in ids.items():
            ends = name.endswith(suffix) and name != suffix
            body = name[: -len(suffix)] if ends else name
            if i in self.parts or len(body) == 1:
                symbols = body.translate(to_bytes)
                if ends:
                    symbols = symbols[:-1] + chr(ord(symbols[-1]) + _END)
                self.automaton.add_word(symbols, (i, len(symbols)))
        self.automaton.make_automaton()
        self.side_by_side: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether merging leaves the two tokens side by side.

        Going back in time, the later made of the two touching parts falls
        apart.  A merge across the border wins if it ranks before the merges
        that took in the touching parts; on equal ranks the leftmost pair wins.
        """
        left_taken = right_taken = 1 << 60
        while True:
            across = self.pair_rank.get((left, right))
            if across is not None and across < left_taken and across <= right_taken:
                return False
            left_made, right_made = self.rank.get(left, -1), self.rank.get(right, -1)
            if left_made < 0 and right_made < 0:
                return True
            if left_made > right_made:
                left, left_taken = self.parts[left][1], left_made
            else:
                right, right_taken = self.parts[right][0], right_made

    def word(self, word: str) -> bytes:
        """Token ids of one word."""
        symbols = word.encode().decode("latin-1")  # one character a byte
        symbols = symbols[:-1] + chr(ord(symbols[-1]) + _END)
        last, sizes, fits = [-1] * (len(symbols) + 1), [0] * (len(symbols) + 1), self.side_by_side
        for end, (token, size) in self.automaton.iter(symbols):
            end += 1
            if last[end] < 0:  # the longest tokens come first, and only one fits
                before = last[end - size]
                if before >= 0:
                    pair = before << 32 | token
                    fit = fits.get(pair)
                    if fit is None:
                        if len(fits) > REMEMBERED:
                            fits.clear()
                        fit = fits[pair] = self._may_follow(before, token)
                    if not fit:
                        continue
                elif end > size:
                    continue
                last[end], sizes[end] = token, size
        ids, at = array("i"), len(symbols)
        while at:
            ids.append(last[at])
            at -= sizes[at]
        ids.reverse()
        return ids.tobytes()

    def _piece(self, piece: str) -> bytes:
        """Token ids, as bytes, of a piece without white space."""
        words = self.word_pattern.findall(piece)
        if len(words) == 1 and len(words[0]) == len(piece):
            ids = self.word(piece)
        else:
            known = self.known
            ids = b"".join([known[w] if w in known else self._piece(w) for w in words])
        if len(piece) <= REMEMBERED_CHARS:
            if len(self.known) > REMEMBERED:
                self.known.clear()
            self.known[piece] = ids
        return ids

    def _plain(self, text: str) -> list[bytes]:
        if _UNUSUAL.search(text):
            # Tables of rare letters differ between libraries, so the vocabulary's own rules apply.
            pieces = [word for word, _ in self.split.pre_tokenize_str(self.normalizer.normalize_str(text))]
        else:
            # A capital sigma is lower-cased alike wherever it stands in a word.
            pieces = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower().split()
        known = self.known
        return [known[p] if p in known else self._piece(p) for p in pieces]

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian 32-bit integers."""
        if self.special_pattern is None or not any(s in text for s in self.special):
            return b"".join(self._plain(text))
        out = []
        for part in self.special_pattern.split(text):
            out += [np.int32(self.special[part]).tobytes()] if part in self.special else self._plain(part)
        return b"".join(out)


@lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> Encoder:
    return Encoder(vocabulary)


def read_vocabulary(spark: SparkSession, path: str | None = None) -> str:
    """Content of a vocabulary file (2 MB), by default the one in the folder TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add `ids_col`, the token ids of the whole text, as array<int>.

    A null or empty text has no tokens.  Special tokens written out in a text
    become their own ids.  A column of the same name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(shared.value)
        ids = [encoder.encode(t.as_py() or "") for t in texts]
        offsets = np.concatenate(([0], np.cumsum([len(x) // 4 for x in ids]))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(ids), np.int32))

    return docs.withColumn(ids_col, encode(F.col(text_col)))


def decode_tokens(encoded: DataFrame, vocabulary: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """Add `text_col`, the tokens' own spellings joined by spaces, special tokens included."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        words = _encoder(shared.value).names.take(ids.flatten())
        texts = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), words)
        return pc.binary_join(texts, pa.scalar(" ", pa.large_string())).cast(pa.string())

    return encoded.withColumn(text_col, decode(F.col(ids_col)))


def token_digests(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of the ids and the decoded text."""
    vocabulary = read_vocabulary(spark, vocabulary_path)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, vocabulary).select("doc_id", "token_ids")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [hashlib.sha256(np.ascontiguousarray(x.values.to_numpy(), "<i4")).hexdigest() for x in batch["token_ids"]]
            texts = [hashlib.sha256(x.as_py().encode()).hexdigest() for x in batch["decoded"]]
            counts = [len(x.values) for x in batch["token_ids"]]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_tokens": pa.array(counts, pa.int64()),
                "ids_sha256": pa.array(ids, pa.string()), "decoded_sha256": pa.array(texts, pa.string()),
            })

    return decode_tokens(encoded, vocabulary).mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
