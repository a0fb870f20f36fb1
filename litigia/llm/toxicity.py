"""Toxicity of texts from a learned lexicon that also catches misspelled terms.

Labelled documents show which words, and which beginnings of words, mark
toxic texts. They form a trie. A Levenshtein automaton of one edit is run
against all branches of the trie at once, and its states are kept as they
appear, so a word costs one step per letter until no term can match. How
much a hit says depends on the term, on whether it was misspelled, on
whether the text repeats it, and on the words around it: a quoted insult is
weaker evidence than a direct one.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litigia.llm.batches import map_texts

#: Labelled documents of either class that the classifier is fitted on, at most.
SAMPLE_ROWS = 6000
#: A term marks toxic texts if it is this many times as common there, and chance would hardly bring forth one such term.
LEAST_RATIO, CHANCE = 20.0, 1e-8
STEM_LENGTHS = (4, 5, 6, 7)
#: Shorter terms must be spelled right: one edit turns them into too many other words.
FUZZY_LENGTH = 5
#: Characters looked at on either side of a hit, and what a hit inside a quotation or report counts.
WINDOW, QUOTED_SHARE = 80, 0.3
#: What an unseen misspelling of a term is taken to say, worth one document.
UNSEEN_MISSPELLING = 0.85
#: Beginnings of words, this long, that a task remembers as harmless, and how many of them.
DEAD_LENGTH, REMEMBERED = 6, 200_000

#: A term, how many edits away it was found, and whether the text uses it directly more than once.
Hit = tuple[str, int, bool]

WORD = re.compile(r"[^\W_]+")
QUOTE_BEFORE = re.compile(r"[\"“„«][^\"“”„«»]*$")
QUOTE_AFTER = re.compile(r"^[^\"“”„«»]*[\"”“»]")
REPORTED = re.compile(r"\b(?:said|says|called|wrote|quoted?|the (?:word|term|insult)s?)\b[^.!?]*$")


@dataclass
class Node:
    """A place in the trie. `word` and `stem` name the term that ends here, whole or as a beginning; `fuzzy` words may be misspelled."""

    children: dict[str, Node] = field(default_factory=dict)
    word: str | None = None
    stem: str | None = None
    fuzzy: bool = False


class TermFinder:
    """Finds the lexicon term, at most one edit away, that a word stands for."""

    def __init__(self, terms: list[str]):
        """A term that ends in `*` matches every word that begins with it.

        Whole words that it covers count as that term, and are found misspelled too.
        """
        stems = {term[:-1] for term in terms if term.endswith("*")}
        self.nodes = [Node()]
        for term in terms:
            node = self.nodes[0]
            for char in term.removesuffix("*"):
                if char not in node.children:
                    node.children[char] = Node()
                    self.nodes.append(node.children[char])
                node = node.children[char]
            if term.endswith("*"):
                node.stem = term
            else:
                covered = (term[:n] + "*" for n in range(1, len(term) + 1) if term[:n] in stems)
                node.word, node.fuzzy = next(covered, term), len(term) >= FUZZY_LENGTH
        self.number = {id(node): i for i, node in enumerate(self.nodes)}
        self.steps: dict[frozenset, dict[str, frozenset]] = {}
        #: First letters after which no term can match, and shorter words that are none.
        self.dead: set[str] = set()

    def _step(self, state: frozenset, char: str) -> frozenset:
        """The (node, edits) reached by one more letter: as written, replaced, added or after a missing one."""
        reached = set()
        for number, edits in state:
            children = self.nodes[number].children
            if char in children:
                reached.add((self.number[id(children[char])], edits))
            if edits == 0:
                reached.add((number, 1))
                for child in children.values():
                    reached.add((self.number[id(child)], 1))
                    if char in child.children:
                        reached.add((self.number[id(child.children[char])], 1))
        return frozenset(reached)

    def find(self, word: str) -> tuple[str, int] | None:
        """(term, edits) for a lower-case word: right spelling before misspelling, then by name; or None."""
        hits, state, read = set(), frozenset([(0, 0)]), 0
        for read, char in enumerate(word, 1):
            steps = self.steps.setdefault(state, {})
            if char not in steps:
                steps[char] = self._step(state, char)
            state = steps[char]
            if not state:
                break
            hits.update((0, self.nodes[n].stem) for n, edits in state if edits == 0 and self.nodes[n].stem)
        for number, edits in state:
            node = self.nodes[number]
            ends = [(edits, node)] + [(1, child) for child in node.children.values() if edits == 0]
            hits.update((e, end.word) for e, end in ends if end.word and (e == 0 or end.fuzzy))
        # a longer word may go on to a term unless the letters remembered rule out all of them
        if not hits and (len(word) < DEAD_LENGTH or (not state and read <= DEAD_LENGTH)):
            if len(self.dead) >= REMEMBERED:
                self.dead.clear()
                self.steps.clear()
            self.dead.add(word[:DEAD_LENGTH])
        return min(hits)[::-1] if hits else None

    def hits(self, text: str) -> dict[Hit, float]:
        """Each term in a text with the weight of its most direct use: 1, or less if only quoted."""
        text = text.lower()
        dead = self.dead
        words = {word for word in set(WORD.findall(text)) if word[:DEAD_LENGTH] not in dead and self.find(word)}
        direct: dict[tuple[str, int], int] = {}
        if words:
            for match in WORD.finditer(text):
                if match.group() in words:
                    hit = self.find(match.group())
                    before, after = text[max(0, match.start() - WINDOW) : match.start()], text[match.end() : match.end() + WINDOW]
                    quoted = (QUOTE_BEFORE.search(before) and QUOTE_AFTER.search(after)) or REPORTED.search(before)
                    direct[hit] = direct.get(hit, 0) + (not quoted)
        return {(*hit, uses > 1): 1.0 if uses else QUOTED_SHARE for hit, uses in direct.items()}


def telling_terms(sample: DataFrame) -> list[str]:
    """Words and word beginnings (ending in `*`) that mark the toxic texts of a labelled sample.

    Uses count once for each different word before them: copies of a text
    repeat its words in the same places and so add nothing.
    """
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return []
    toxic, clean = sizes[1], sizes[0]
    least = math.ceil(math.log(CHANCE) / math.log(toxic / (toxic + clean)))
    words = sample.select("toxic", F.split(F.lower("text"), r"[^\p{L}\p{N}]+").alias("words"))
    uses = F.transform("words", lambda word, at: F.struct(word.alias("word"), F.when(at > 0, F.get("words", at - 1)).otherwise("").alias("before")))
    counts = (
        words.select("toxic", F.explode(uses).alias("use")).select("toxic", "use.*")
        .where(F.length("word") >= min(STEM_LENGTHS))
        .groupBy("word", "before").agg(F.max("toxic").alias("bad"), F.max(1 - F.col("toxic")).alias("good"))
        .groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    )
    stems = [F.when(F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in STEM_LENGTHS]
    terms = counts.select(F.explode(F.array("word", *stems)).alias("term"), "bad", "good").where("term IS NOT NULL")
    terms = terms.groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    ratio = (F.col("bad") / (toxic + 1)) / ((F.col("good") + 0.5) / (clean + 1))
    found = {row["term"]: row["bad"] for row in terms.where((F.col("bad") >= least) & (ratio >= LEAST_RATIO)).collect()}

    def stems(term: str) -> list[str]:
        """The shorter beginnings of a term, or those of a whole word."""
        return [term[:n] + "*" for n in STEM_LENGTHS if n <= len(term.removesuffix("*")) and term[:n] + "*" != term]

    longer: dict[str, int] = {}
    for term, uses in found.items():
        for stem in stems(term):
            longer[stem] = max(uses, longer.get(stem, 0))
    # a beginning that one longer term explains is that term; a longer beginning adds nothing to a shorter one, but
    # whole words do: their misspellings
    exact = {term for term, uses in found.items() if not term.endswith("*") or longer.get(term, 0) < 0.9 * uses}
    return sorted(term for term in exact if not term.endswith("*") or exact.isdisjoint(stems(term)))


def learn(docs: DataFrame, labels: DataFrame) -> tuple[list[str], dict[Hit, float], float]:
    """Terms, what a hit of each says (0 to 1), and the score of a text without hits.

    One use and several are learned apart: a term that clean texts hold once
    by chance may still mark those that repeat it.

    `labels` holds (doc_id, toxic); rows with other values than 0 and 1 are
    left out. Up to SAMPLE_ROWS of either class are used, chosen by a hash
    of their id. Without labels of both classes nothing is learned.
    """
    chosen = [labels.where(F.col("toxic") == label).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS) for label in (0, 1)]
    sample = docs.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").where("text IS NOT NULL").select("text", "toxic").checkpoint()
    terms = telling_terms(sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder, totals = TermFinder(terms), {}
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for hit in finder.hits(text) or [("", 0, False)]:
                    totals.setdefault(hit, [0, 0])[label] += 1
        rows = [(*hit, good, bad) for hit, (good, bad) in totals.items()]
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    schema = pa.schema([("term", pa.string()), ("edits", pa.int64()), ("repeated", pa.bool_()), ("good", pa.int64()), ("bad", pa.int64())])
    counted = sample.mapInArrow(count, "term string, edits long, repeated boolean, good long, bad long").groupBy("term", "edits", "repeated")
    seen = {(r[0], r[1], r[2]): (r[3], r[4]) for r in counted.agg(F.sum("good"), F.sum("bad")).collect()}
    good, bad = seen.pop(("", 0, False), (0, 0))
    base = (bad + 0.5) / (good + bad + 1)
    evidence = {}
    for term in terms:
        for edits in (0, 1):
            # a misspelling says no more than the right spelling
            says = min(UNSEEN_MISSPELLING, evidence[term, 0, False]) if edits else UNSEEN_MISSPELLING
            for repeated in (False, True):  # where repetition was never seen, it says what one use says
                good, bad = seen.get((term, edits, repeated), (0, 0))
                says = evidence[term, edits, repeated] = (bad + says) / (good + bad + 1)
    return terms, evidence, min(base, 0.5)


def score(docs: DataFrame, model: tuple[list[str], dict[Hit, float], float]) -> DataFrame:
    """(doc_id, score, terms) for every whole text; the higher the score (0 to 1), the likelier it is toxic.

    Each term found is an independent reason, so the score is the chance
    that at least one holds. Terms that say no more than an even guess are
    ignored. `terms` lists what was found. Null and empty texts have the
    score of a text without hits; repeated rows are each scored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        terms, evidence, base = shared.value
        finder = TermFinder(terms)

        def run(texts: list[str]) -> list[list]:
            scores, found = [], []
            for text in texts:
                innocent, told = 1 - base, []
                for hit, weight in sorted(finder.hits(text).items()):
                    says = evidence[hit]
                    if says > 0.5:
                        innocent *= 1 - says * weight
                        told.append(hit[0])
                scores.append(1 - innocent)
                found.append(told)
            return [scores, found]

        return run

    return map_texts(docs, ["doc_id"], "score double, terms array<string>", start)
