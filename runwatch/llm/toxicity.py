"""Toxicity by a learned lexicon that tolerates misspelling.

The lexicon is learned from labelled texts and held in a trie. Levenshtein automata of all its
terms run along the trie together, as one machine whose states are built when first needed, so a
word is read once whatever the number of terms. What surrounds a term is scored too: a term inside
quotation marks is likelier to be reported than meant.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log, prod

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.llm.batches import map_lists
from runwatch.llm.storage import broadcast_if_small, stored

# Characters written for a letter because they look like it. They may stand in terms of any length.
LOOKALIKES = {
    "a": "@4", "b": "8", "c": "(k", "e": "3", "g": "9", "i": "1!|l", "k": "c", "l": "1|i", "o": "0", "s": "$5z", "t": "7+",
    "u": "v", "v": "u", "z": "2s",
}
# Punctuation inside a run of characters that ends a word, unless it can stand for a letter.
INNER = str.maketrans(dict.fromkeys(",;:/\\&=<>[]{}_…–—", " "))
OWNER = re.compile(r"(?<=\w)['’](?=\w)")
CONTEXT_WORDS = 12
QUOTED = 0.3
OPENING, CLOSING = "\"“”„«»‹›‘", "\"“”«»‹›’"
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
WORDS_KEPT = 500_000


def split_words(text: str | None) -> list[str]:
    """The words of a text in lower case, with the punctuation around them."""
    return OWNER.sub(" ", (text or "").lower().translate(INNER)).split()


def edits_allowed(length: int) -> int:
    """How many edits a term of this length tolerates; near short terms lie too many ordinary words."""
    return 0 if length < 5 else 1 if length < 9 else 2


class FuzzyLexicon:
    """A trie of terms, searched by the Levenshtein automata of all terms at once.

    A state is a set of places: a node of the trie, the edits so far, and whether lookalikes were read.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.terms: list[str | None] = [None]
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.terms.append(None)
                node = self.children[node][letter]
            self.terms[node] = term
        # The edits that the longest term below each node tolerates.
        self.allowed = [edits_allowed(len(term or "")) for term in self.terms]
        for node in range(len(self.children) - 1, -1, -1):
            self.allowed[node] = max([self.allowed[node], *(self.allowed[child] for child in self.children[node].values())])
        self.states: list[frozenset] = []
        self.numbers: dict[frozenset, int] = {}
        self.moves: list[dict[str, int]] = []
        self.found: list[tuple[str, int] | None] = []
        self.start = self._state({(0, 0, False)})

    def match(self, word: str) -> tuple[str, int] | None:
        """The nearest term, and 1 if it is misspelled, else 0; the first in order of letters if several are as near."""
        state = self.start
        for letter in word:
            state = self.moves[state].get(letter, -1)
            if state < 0:
                return self._match_slowly(word)
            if not self.states[state]:
                return None
        return self.found[state]

    def _match_slowly(self, word: str) -> tuple[str, int] | None:
        """``match`` where a move is still to be built."""
        state = self.start
        for letter in word:
            if letter not in self.moves[state]:
                self.moves[state][letter] = self._state(self._after(self.states[state], letter))
            state = self.moves[state][letter]
        return self.found[state]

    def _after(self, places: frozenset, letter: str) -> set[tuple[int, int, bool]]:
        after = set()
        for node, edits, alike in places:
            for own, child in self.children[node].items():
                if own == letter:
                    after.add((child, edits, alike))
                else:
                    if letter in LOOKALIKES.get(own, ""):
                        after.add((child, edits, True))
                    if edits < self.allowed[child]:
                        after.add((child, edits + 1, alike))
            if edits < self.allowed[node]:
                after.add((node, edits + 1, alike))  # a letter too many
        return after

    def _state(self, places: set[tuple[int, int, bool]]) -> int:
        places, new = set(places), list(places)
        while new:  # letters left out
            node, edits, alike = new.pop()
            for child in self.children[node].values():
                if edits < self.allowed[child] and (child, edits + 1, alike) not in places:
                    places.add((child, edits + 1, alike))
                    new.append((child, edits + 1, alike))
        key = frozenset(places)
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.moves.append({})
            ends = [(edits, alike, self.terms[node]) for node, edits, alike in key if self.terms[node] is not None]
            ends = [end for end in ends if end[0] <= edits_allowed(len(end[2]))]
            nearest = min(ends, default=None)
            self.found.append(nearest and (nearest[2], int(nearest[0] > 0 or nearest[1])))
        return self.numbers[key]


class TermFinder:
    """Finds lexicon terms in texts; words seen before are not read again."""

    def __init__(self, terms: list[str]):
        self.lexicon, self.known = FuzzyLexicon(terms), {}

    def hits(self, text: str | None) -> dict[tuple[str, int], float]:
        """For each (term, distance) in the text, how much its least quoted place counts (0 to 1)."""
        words = split_words(text)
        known, found = self.known, {}
        if len(known) > WORDS_KEPT:
            known.clear()
        for word in set(words):
            hit = known.get(word, 0)
            if hit == 0:
                hit = known[word] = self.lexicon.match(EDGES.sub("", word))
            if hit:
                found[word] = hit
        if not found:
            return {}
        counts: dict[tuple[str, int], float] = {}
        for i, word in enumerate(words):
            if word in found and counts.get(found[word], 0) < 1:
                counts[found[word]] = max(counts.get(found[word], 0), QUOTED if quoted(words, i) else 1.0)
        return counts


def quoted(words: list[str], at: int) -> bool:
    """Whether a quotation opens before word ``at`` and closes after it, both within the context window."""
    for i in range(at, max(-1, at - CONTEXT_WORDS), -1):
        if i < at and words[i][-1] in CLOSING:
            return False
        if words[i][0] in OPENING:
            return any(words[j].rstrip(".,;:!?")[-1:] in tuple(CLOSING) for j in range(at, min(len(words), at + CONTEXT_WORDS)))
    return False


def learn(docs: DataFrame, labels: DataFrame, rows: int = 20_000, precision: float = 0.8) -> dict[tuple[str, int], float]:
    """The lexicon: for each (term, distance) the share of toxic texts among those that contain it.

    ``labels`` has doc_id and toxic (0 or 1; other rows are ignored). At most ``rows`` of them,
    taken by a hash of their id, are used, with the texts that ``docs`` has for them. A term needs three toxic texts that are not
    copies of each other, at least the given smoothed share of toxic texts, and more of them than
    chance gives some word.
    """
    labels = labels.filter("toxic in (0, 1)").select("doc_id", "toxic").distinct()
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows)
    texts = docs.select("doc_id", "text").filter("text is not null")
    sample = stored(texts.join(broadcast_if_small(chosen), "doc_id"), "toxicity-sample")

    def toxic_words(batches):
        for (texts,) in batches:
            for text in texts:
                words = [EDGES.sub("", w) for w in split_words(text)]
                distinct = [w for w in set(words) if w]
                yield distinct, [origin(words)] * len(distinct)

    toxic = map_lists(sample.filter("toxic = 1").select("text"), toxic_words, "word string, origin long")
    toxic = toxic.groupBy("word").agg(F.count_distinct("origin").alias("n")).filter("n >= 3")
    n_toxic = {r["word"]: r["n"] for r in toxic.collect()}  # bounded by the sample

    def clean_words(batches):
        counts = Counter()
        for (texts,) in batches:
            for text in texts:
                counts.update({EDGES.sub("", w) for w in split_words(text)} & n_toxic.keys())
        yield list(counts), list(counts.values())

    clean = map_lists(sample.filter("toxic = 0").select("text"), clean_words, "word string, n long")
    n_clean = {r["word"]: r["n"] for r in clean.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    rate = sample.agg(F.avg("toxic")).first()[0] or 0.0
    lexicon = {}
    for word, n in n_toxic.items():
        share = (n + 0.1) / (n + n_clean.get(word, 0) + 0.5)
        # How much likelier the counts are under this share than under the overall one.
        evidence = n * log(share / rate) + n_clean.get(word, 0) * log((1 - share) / (1 - rate)) if rate < share else 0
        if share >= precision and evidence > log(len(n_toxic)) + 2:
            lexicon[word, 0] = share
    terms = [w for w, _ in lexicon]

    def misspelled(batches):
        """Texts that hold a misspelled term and no well-spelled one tell what misspelling means."""
        finder, counts = TermFinder(terms), Counter()
        for texts, labels in batches:
            for text, toxic in zip(texts, labels):
                hits = finder.hits(text)
                if all(distance for _, distance in hits):
                    counts.update((term, int(toxic)) for term, _ in hits)
        yield [w for w, _ in counts], [t for _, t in counts], list(counts.values())

    near = Counter()
    found = map_lists(sample.select("text", "toxic"), misspelled, "word string, toxic int, n long")
    for r in found.groupBy("word", "toxic").agg(F.sum("n").alias("n")).collect():
        near[r["word"], r["toxic"]] = r["n"]
    for term in terms:
        n = near[term, 0] + near[term, 1]
        lexicon[term, 1] = (near[term, 1] + 0.9 * lexicon[term, 0]) / (n + 1)
    return lexicon


def origin(words: list[str]) -> int:
    """The smallest hash of three words in a row, which copies of a text mostly share."""
    runs = (" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2)))
    return min(map(xxhash.xxh64_intdigest, runs)) >> 1


def toxicity(docs: DataFrame, lexicon: dict[tuple[str, int], float]) -> DataFrame:
    """How likely each whole text is toxic.

    Every lexicon term in a text is taken as independent evidence with its learned share, less if
    it stands in quotation marks only. Returns doc_id, score (0 to 1), predicted (1 from 0.5 on)
    and terms, the lexicon terms found. Null and empty texts score 0. A repeated row gives a
    repeated result; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)  # bounded by the learning sample

    def run(batches):
        shares = shared.value
        finder = TermFinder(sorted({term for term, _ in shares}))
        for ids, texts in batches:
            scores, terms = [], []
            for text in texts:
                hits = finder.hits(text)
                scores.append(1 - prod(1 - shares[hit] * weight for hit, weight in hits.items()))
                terms.append(sorted({term for term, _ in hits}))
            yield ids, scores, terms

    kind = dict(docs.dtypes)["doc_id"]
    rows = map_lists(docs.select("doc_id", "text"), run, f"doc_id {kind}, score double, terms array<string>")
    return rows.select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "terms")
