"""Token counts of whole texts, without encoding most of their words.

A tokenizer that drops white space never merges across it, so a text has
as many tokens as its words have, added up. For the words, a proof made
once lists every vocabulary string that encodes alone as exactly one
token: a pre-token on that list counts as one without running the merges,
and only the others go through them.
"""

from __future__ import annotations

import json
import re
from pathlib import Path

import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from litigia.llm.batches import map_texts

WORD_END = "</w>"
#: Words of Latin letters and common signs: composed already, so lower-casing is all that normalising does to them.
LATIN = re.compile("[!-~\u00a1-\u024f]*")
#: Words whose counts a task remembers before it starts afresh; bounds memory, not results.
REMEMBERED_WORDS = 300_000


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The pre-tokens (in the tokenizer's byte alphabet) that the merges turn into one token."""
    model = tokenizer.model
    words = (entry.removesuffix(WORD_END) for entry in tokenizer.get_vocab() if entry.endswith(WORD_END))
    return frozenset(word for word in words if word and len(model.tokenize(word)) == 1)


def byte_alphabet() -> dict[int, int]:
    """The sign that stands for each byte in a byte-level vocabulary: visible Latin-1 signs for themselves, others from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: 256 + place for place, byte in enumerate(hidden)}


def text_counter(definition: str, whole: frozenset[str]):
    """A function from text to its number of tokens, for a tokenizer given as JSON and its whole tokens."""
    tokenizer = Tokenizer.from_str(definition)
    model, normalizer, splitter = tokenizer.model, tokenizer.normalizer, tokenizer.pre_tokenizer
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    latin_split = regex.compile(json.loads(definition)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
    alphabet = byte_alphabet()
    words: dict[str, int] = {}
    pieces: dict[str, int] = {}

    def merged(piece: str) -> int:
        return 1 if piece in whole else len(model.tokenize(piece))

    def count_word(word: str) -> int:
        if "|" in word and any(token in word for token in special):
            return len(tokenizer.encode(word, add_special_tokens=False))
        if not LATIN.fullmatch(word):
            return sum(merged(piece) for piece, _ in splitter.pre_tokenize_str(normalizer.normalize_str(word)))
        total = 0
        for piece in latin_split.findall(word.lower()):
            tokens = pieces.get(piece)
            if tokens is None:
                tokens = pieces[piece] = merged(piece.encode().decode("latin-1").translate(alphabet))
            total += tokens
        return total

    def count(text: str) -> int:
        total = 0
        for word in text.replace("\n", " ").split(" "):
            tokens = words.get(word)
            if tokens is None:
                if len(words) >= REMEMBERED_WORDS:
                    words.clear()
                    pieces.clear()
                tokens = words[word] = count_word(word)
            total += tokens
        return total

    return count


def token_counts(docs: DataFrame, tokenizer_file: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The `keep` columns and n_tokens of every document, as the tokenizer's own library counts the whole text.

    No begin, end or other special tokens are added; special strings that
    stand in a text count as the one token the library makes of them.
    `tokenizer_file` is a tokenizers JSON file of a BPE that marks word ends
    and drops white space; others are refused. Null and empty texts have 0
    tokens; repeated rows are counted each.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(definition)
    if tokenizer.encode("a \n b", add_special_tokens=False).tokens != ["a" + WORD_END, "b" + WORD_END]:
        raise ValueError(f"{tokenizer_file}: not a tokenizer with word ends that drops white space")
    shared = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(tokenizer)))

    def start():
        count = text_counter(*shared.value)
        return lambda texts: [[count(text) for text in texts]]

    return map_texts(docs, list(keep), "n_tokens long", start)
