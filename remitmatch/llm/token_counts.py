"""Token counts of whole texts without tokenising every word again.

A byte-level BPE tokenizer first splits a text into pre-tokens and encodes each
on its own, so a text's count is the sum over its pre-tokens. Two tiers hold their
lengths: a compact hash table of frequent pre-tokens, taken from the tokenizer's
own vocabulary and broadcast once, and a cache in every worker, which the
tokenizer fills on a miss. Texts stay where they are; no pre-token is shuffled.

Counts equal those of the tokenizers library. Texts that hold one of the
tokenizer's special strings, or characters whose class depends on the Unicode
version, are given to the library whole.

Defined results: a null text counts as empty, with no bytes and no tokens.
Repeated rows get equal counts. An empty table gives an empty result. Columns
other than those named are ignored.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from remitmatch.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)

#: The public split pattern of byte-level BPE vocabularies.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: A space with white space, or an end of the text, on either side.
SPACED_OUT = re.compile(r" (?<=\s )(?!\S)")
#: Entries that each of a worker's caches holds at most (some 50 MB).
CAPACITY = 500_000
#: Marks that end a word and are a pre-token of their own after a letter.
MARKS = frozenset(".,;:!?")
#: The vocabulary's signs for bytes: printable ones stand for themselves, the others for 256 and up, in order.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_SIGNS = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in PRINTABLE)}

SPACE_SIGN = chr(BYTE_SIGNS[32])


class UncertainSplit(Exception):
    """A pre-token's borders may differ between Unicode versions."""


class PreTokenLengths(dict):
    """Tokens of each pre-token: the broadcast table, and what was encoded since."""

    def __init__(self, frequent: dict[str, int], tokenizer: Tokenizer):
        super().__init__(frequent)
        self.frequent, self.model = frequent, tokenizer.model

    def __missing__(self, piece: str) -> int:
        return remember(self, piece, self.encoded(piece))

    def encoded(self, piece: str) -> int:
        if not piece.isascii() and any(unicodedata.ucd_3_2_0.category(c) == "Cn" for c in piece):
            raise UncertainSplit
        return len(self.model.tokenize(piece.encode("utf-8", "replace").decode("latin-1").translate(BYTE_SIGNS)))


class WordLengths(dict):
    """Tokens of each text between two single spaces, the first of them included.

    Pre-tokens never reach across a space that has a character other than white
    space on one side, so most texts are counted word by word.
    """

    def __init__(self, pieces: PreTokenLengths):
        self.frequent = {w[1:]: n for w, n in pieces.frequent.items() if w[0] == " " and len(w) > 1}
        super().__init__(self.frequent)
        self.pieces, self.split = pieces, regex.compile(PRE_TOKEN).findall

    def __missing__(self, word: str) -> int:
        if word.isalpha():
            n = len(self.pieces.model.tokenize(SPACE_SIGN + word)) if word.isascii() else self.pieces.encoded(" " + word)
            return remember(self, word, n)
        if word[-1:] in MARKS and word[:-1].isalpha():
            return self[word[:-1]] + self.pieces[word[-1]]
        return self.of_text(" " + word)

    def of_text(self, text: str) -> int:
        return sum(map(self.pieces.__getitem__, self.split(text)))


def remember(cache: dict, key: str, n: int) -> int:
    """Keep a length; a full cache starts again from the broadcast table."""
    if len(key) <= 64:
        if len(cache) >= CAPACITY:
            cache.clear()
            cache.update(cache.frequent)
        cache[key] = n
    return n


def frequent_lengths(tokenizer: Tokenizer) -> dict[str, int]:
    """Lengths of the vocabulary's entries that a text can hold as one pre-token."""
    split = regex.compile(PRE_TOKEN)
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    words = {tokenizer.decode([i]) for i in range(tokenizer.get_vocab_size())} - special
    words = sorted(w for w in words if w and "�" not in w and w.isascii() and split.fullmatch(w) and split.findall(w) == [w])
    return {w: len(e.ids) for w, e in zip(words, tokenizer.encode_batch(words, add_special_tokens=False))}


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every document.

    ``tokenizer_file`` is a byte-level BPE tokenizer in the JSON format of the
    tokenizers library. Only the driver reads it.
    """
    source = Path(tokenizer_file).read_text(encoding="utf-8")
    settings = json.loads(source)
    split = settings.get("pre_tokenizer") or {}
    if split.get("type") != "ByteLevel" or not split.get("use_regex", True) or split.get("add_prefix_space") or settings.get("normalizer"):
        raise ValueError("only byte-level BPE tokenizers without normalizer or prefix space are supported")
    shared = docs.sparkSession.sparkContext.broadcast((source, frequent_lengths(Tokenizer.from_str(source))))
    special = [t["content"] for t in settings["added_tokens"]]

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        definition, frequent = shared.value
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        words = WordLengths(PreTokenLengths(frequent, tokenizer))

        def count(t: str | None) -> int:
            if not t:
                return 0
            if not any(s in t for s in special):
                try:
                    if SPACED_OUT.search(t):
                        return words.of_text(t)
                    first, *rest = t.split(" ")
                    return words.of_text(first) + sum(map(words.__getitem__, rest))
                except UncertainSplit:
                    pass
            return len(tokenizer.encode(t, add_special_tokens=False).ids)

        for texts in batches:
            yield texts.map(count, na_action=None).astype("int64")

    return docs.select(
        F.col(key).alias("doc_id"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
