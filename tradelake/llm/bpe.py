"""Byte-pair encoding by a tokenization automaton, and decoding by its arc labels.

The merge list of a tokenizer is compiled into a deterministic automaton over
tokens that accepts exactly the token sequences which merging would produce.
Each merge adds one gadget: a new state behind the left token from which the
right token can no longer follow, and an arc for the merged token around it. A
word is then encoded by running it through the automaton's transitions, without
applying any merge, and a token sequence is decoded by writing out the labels of
its arcs.
"""

from __future__ import annotations

import json
import os
import re
import struct
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

ENCODED = "struct<ids:binary,text:string>"
_ALWAYS = 1 << 60

# The split pattern of lower-cased ASCII text: English clitics, runs of letters,
# single digits, and runs of anything else but white space.
WORDS = re.compile(r"""'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\x09-\x0D\x20a-z0-9]+""")


@dataclass
class MergeAutomaton:
    """The tokenization automaton of a merge list.

    Tokens are numbered as in ``labels``. The state behind a token is told by
    the token and the number of the merge up to which its gadgets count:
    ``cuts[u][v]`` is the merge that stopped ``v`` from following ``u``, and
    ``parts[t]`` holds the merge that made ``t`` with its left and right token.
    A merged token enters the state that its right part led to when the merge
    was added, and leaves every state that its left part could leave then.
    """

    labels: dict[int, str]
    merges: list[tuple[str, str]]
    suffix: str
    special: dict[str, int]
    splitter: str

    def __post_init__(self) -> None:
        self.numbers = {label: number for number, label in self.labels.items()}
        self.cuts: dict[int, dict[int, int]] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        self.spines: dict[int, tuple[list, list]] = {}
        self.arcs: dict[int, bool] = {}
        for order, (left, right) in enumerate(self.merges):
            self._add_gadget(order, self.numbers[left], self.numbers[right], self.numbers[left + right])

    def _add_gadget(self, order: int, left: int, right: int, merged: int) -> None:
        self.cuts.setdefault(left, {}).setdefault(right, order)
        self.parts.setdefault(merged, (order, left, right))

    def follows(self, before: int, token: int) -> bool:
        """Whether the state behind ``before`` has an arc for ``token``."""
        arcs = self._spines(token)[1]
        for cut, until in self._spines(before)[0]:
            for arc, since in arcs:
                order = cut.get(arc)
                if order is not None and order < until and order <= since:
                    return False
        return True

    def _spines(self, token: int) -> tuple[list, list]:
        """What decides about the arcs behind and before a token.

        Behind it count the cuts of the token and of its last parts, each up to
        the merge that took the part up. Before it count the token and its first
        parts, each from that merge on.
        """
        found = self.spines.get(token)
        if found is None:
            cuts, arcs = [], []
            part, until = token, _ALWAYS
            while part is not None:
                if part in self.cuts:
                    cuts.append((self.cuts[part], until))
                until, _, part = self.parts.get(part, (0, None, None))
            part, since = token, _ALWAYS
            while part is not None:
                arcs.append((part, since))
                since, part, _ = self.parts.get(part, (0, None, None))
            found = self.spines[token] = (cuts, arcs)
        return found

    @cached_property
    def reaches(self) -> dict[str, int]:
        """The length of the longest token for each beginning of four letters that a token has."""
        found: dict[str, int] = {}
        for label in self.numbers:
            if label not in self.special:
                size = len(label.removesuffix(self.suffix))
                if size > 3 and size > found.get(label[:4], 0):
                    found[label[:4]] = size
        return found

    def encode_word(self, word: str) -> list[int]:
        """The automaton's only path that spells ``word``, as token numbers.

        ``word`` is in byte letters. Longer tokens are tried first, from the
        longest one that begins like the rest of the word. Every prefix of a
        word has a single accepted path, so a position that was left again
        never has to be entered a second time.
        """
        numbers, parts, arcs, reaches, size = self.numbers, self.parts, self.arcs, self.reaches, len(word)
        spelled = word + self.suffix
        path, ends, left = [-1], [0], {0}
        while ends[-1] < size:
            begin, before = ends[-1], path[-1]
            for end in range(min(size, begin + reaches.get(word[begin : begin + 4], 3)), begin, -1):
                token = numbers.get(word[begin:end] if end < size else spelled[begin:])
                if token is None or end in left or (end - begin > 1 and token not in parts):
                    continue
                arc = before << 32 | token
                allowed = before < 0 or arcs.get(arc)
                if allowed is None:
                    allowed = arcs[arc] = self.follows(before, token)
                if allowed:
                    path.append(token)
                    ends.append(end)
                    left.add(end)
                    break
            else:
                path.pop()
                ends.pop()
        return path[1:]

    def decode(self, ids: list[int]) -> str:
        """The labels of the arcs that ``ids`` name, joined by spaces."""
        return " ".join(self.labels[i] for i in ids)


def load_automaton(path: str) -> MergeAutomaton:
    """Compile the merges of a tokenizer file in the JSON format of the tokenizers library.

    The file must hold a byte-level BPE model with a word-end suffix, as
    ``word_bpe_49k.json`` does.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model = content["model"]
    special = {added["content"]: added["id"] for added in content["added_tokens"]}
    labels = {number: label for label, number in {**model["vocab"], **special}.items()}
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    suffix = model["end_of_word_suffix"] or ""
    content["added_tokens"], content["model"] = [], {**model, "vocab": {}, "merges": []}
    return MergeAutomaton(labels, merges, suffix, special, json.dumps(content))


class _Encoder:
    """Encodes whole texts in one Python process, remembering the pieces it has met.

    A piece is what stands between ASCII white space. No token spans two pieces,
    and neither normalisation nor the split pattern looks beyond one.
    """

    def __init__(self, automaton: MergeAutomaton, remembered: int = 300_000) -> None:
        self.automaton, self.remembered = automaton, remembered
        self.splitter = Tokenizer.from_str(automaton.splitter)
        self.special = re.compile("(" + "|".join(map(re.escape, automaton.special)) + ")")
        self.pieces: dict[bytes, tuple[bytes, bytes]] = {}
        self.words: dict[str, list[int]] = {}

    def split(self, part: str) -> list[str]:
        """The words of a piece in byte letters, normalised and split as the tokenizer file says.

        For printable ASCII text that means lower case and the pattern
        ``WORDS``. Other text depends on Unicode tables and byte letters, for
        which the library's own are used.
        """
        if part.isascii() and part.isprintable():
            return WORDS.findall(part.lower())
        plain = self.splitter.normalizer.normalize_str(part)
        return [word for word, _ in self.splitter.pre_tokenizer.pre_tokenize_str(plain)]

    def word(self, word: str) -> tuple[bytes, bytes]:
        """The packed ids of a word, and their labels with a space behind each."""
        known = self.words.get(word)
        if known is None:
            if len(self.words) >= self.remembered:
                self.words.clear()
                self.automaton.arcs.clear()
            known = self.words[word] = self.packed(self.automaton.encode_word(word))
        return known

    def packed(self, ids: list[int]) -> tuple[bytes, bytes]:
        return struct.pack(f"<{len(ids)}I", *ids), "".join([self.automaton.labels[i] + " " for i in ids]).encode()

    def piece(self, raw: bytes) -> tuple[bytes, bytes]:
        found = []
        for part in self.special.split(raw.decode("utf-8", "replace")):
            if part in self.automaton.special:
                found.append(self.packed([self.automaton.special[part]]))
            else:
                found += map(self.word, self.split(part))
        return found[0] if len(found) == 1 else (b"".join([f[0] for f in found]), b"".join([f[1] for f in found]))

    def text(self, raw: bytes) -> dict:
        known, pieces = self.pieces, raw.split()
        found = list(map(known.get, pieces))
        if None in found:
            for place, piece in enumerate(pieces):
                if found[place] is None:
                    # An earlier place of this text may have made it.
                    made = known.get(piece)
                    if made is None:
                        made = self.piece(piece)
                        if len(known) >= self.remembered:
                            known.clear()
                        known[piece] = made
                    found[place] = made
        return {"ids": b"".join([f[0] for f in found]), "text": b"".join([f[1] for f in found])[:-1]}


_encoders: dict[str, _Encoder] = {}


def encode_and_decode(spark: SparkSession, text: Column | str, tokenizer: str) -> Column:
    """Encode a text column and decode the result again.

    ``tokenizer`` is the path of the tokenizer file; the session's driver reads it and the compiled
    automaton, whose size the vocabulary bounds, goes to the executors once.
    Returns a struct of ``ids`` (token ids as little-endian unsigned 32-bit
    integers) and ``text`` (their labels, joined by spaces). A null text is
    treated as an empty one, which has no tokens.
    """
    automaton = spark.sparkContext.broadcast(load_automaton(tokenizer))
    name = f"{tokenizer}:{automaton._jbroadcast.id()}"

    @F.arrow_udf(ENCODED)
    def encode(column: pa.Array) -> pa.Array:
        if name not in _encoders:
            _encoders.clear()
            _encoders[name] = _Encoder(automaton.value)
        encoder = _encoders[name]
        made = [encoder.text(value.as_py() or b"") for value in column.cast(pa.binary())]
        return pa.StructArray.from_arrays(
            [
                pa.array([m["ids"] for m in made], pa.binary()),
                pa.array([m["text"] for m in made], pa.binary()).cast(pa.string()),
            ],
            names=["ids", "text"],
        )

    return encode(F.col(text) if isinstance(text, str) else text)


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    coded = docs.select("doc_id", encode_and_decode(spark, "text", tokenizer_path()).alias("coded"))
    return coded.select(
        "doc_id",
        (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.text", 256).alias("decoded_sha256"),
    )
