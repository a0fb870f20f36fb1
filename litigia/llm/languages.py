"""Which languages a text is written in, and in what proportions, from letter trigrams.

A text is seen as a mixture: each trigram comes from one of the learned
languages. Expectation-maximisation finds the proportions that make the
text likeliest; a language joins the mixture only if the likelihood it adds
outweighs a penalty.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litigia.llm.batches import map_texts

#: Trigrams are counted in this many hash buckets.
BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS
UNKNOWN = "und"
_SMOOTHING = 0.5
_ROUNDS, _ORDERING_ROUNDS, _SETTLED = 30, 4, 1e-3
#: Log-likelihood that a further language must add: a fixed part and one that grows with the text.
_PENALTY, _PENALTY_PER_TRIGRAM = 4.0, 0.01


def letter_table() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def trigram_buckets(text: str, letters: np.ndarray) -> np.ndarray:
    """A hash bucket for each trigram of the lower-cased text; anything but letters counts as one word gap."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="<u4")
    is_letter = letters[codes]
    if not is_letter.any():
        return np.empty(0, np.int64)
    gap = np.zeros(1, np.uint32)
    kept = is_letter.copy()
    kept[1:] |= is_letter[:-1]  # a letter, or the first other sign after one
    codes = np.concatenate([gap, (codes * is_letter)[kept], gap]).astype(np.uint32, copy=False)
    mixed = (codes[:-2] * np.uint32(961) + codes[1:-1] * np.uint32(31) + codes[2:]) * np.uint32(2654435761)
    return mixed >> np.uint32(32 - BUCKET_BITS)


def learn(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages in (text, lang) and the log-probability of each trigram bucket in each of them.

    Every labelled row counts. Each task adds up its own trigrams, so what
    is gathered is one number per language and bucket.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, totals = letter_table(), {}
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                total += np.bincount(trigram_buckets(text, letters), minlength=BUCKETS)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])], ["lang", "bucket", "n"]
            )

    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    counts = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n")).toArrow()
    languages = sorted(set(counts.column(0).to_pylist()))
    table = np.full((len(languages), BUCKETS), _SMOOTHING)
    place = {lang: i for i, lang in enumerate(languages)}
    rows_of = np.array([place[lang] for lang in counts.column(0).to_pylist()], np.int64)
    np.add.at(table, (rows_of, np.asarray(counts.column(1), np.int64)), np.asarray(counts.column(2), np.int64))
    return languages, np.log(table / table.sum(axis=1, keepdims=True))


def _mixture(likelihood: np.ndarray, times: np.ndarray, rounds: int = _ROUNDS) -> tuple[np.ndarray, float]:
    """Proportions of the languages (rows) by expectation-maximisation, and the log-likelihood they reach."""
    shares = np.full(len(likelihood), 1 / len(likelihood))
    for _ in range(rounds):
        joint = shares[:, None] * likelihood
        new = (joint / joint.sum(axis=0)) @ times / times.sum()
        settled = np.abs(new - shares).max() < _SETTLED
        shares = new
        if settled:
            break
    return shares, float(np.log(shares @ likelihood) @ times)


def proportions(buckets: np.ndarray, log_likelihood: np.ndarray) -> dict[int, float]:
    """The languages of a text and their shares, largest first.

    Languages are tried in the order of their share in the full mixture,
    and the set stops growing when the next one does not pay its penalty.
    """
    counts = np.bincount(buckets, minlength=BUCKETS)
    seen = np.flatnonzero(counts)
    times, logs = counts[seen].astype(float), log_likelihood[:, seen]
    likelihood = np.exp(logs - logs.max(axis=0))
    offset = float(logs.max(axis=0) @ times)
    alone = logs @ times
    best = int(alone.argmax())
    chosen, shares, reached = [best], np.ones(1), float(alone[best]) - offset
    order = [int(i) for i in np.argsort(-_mixture(likelihood, times, _ORDERING_ROUNDS)[0], kind="stable") if i != best]
    for other in order:
        new, value = _mixture(likelihood[[*chosen, other]], times)
        if value - reached < _PENALTY + _PENALTY_PER_TRIGRAM * times.sum():
            break
        chosen, shares, reached = [*chosen, other], new, value
    return dict(sorted(zip(chosen, shares.tolist()), key=lambda x: (-x[1], x[0])))


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """(`keep` columns, lang_pred, score, languages) for every whole text.

    `languages` maps each language found to its share; `lang_pred` is the
    one with the largest share and `score` that share. Texts that are null
    or hold no letter are `und` with score 0 and no languages, as are all
    texts when nothing was learned. Repeated rows are each predicted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        names, log_likelihood = shared.value
        letters = letter_table()

        def run(texts: list[str]) -> list[list]:
            found = []
            for text in texts:
                buckets = trigram_buckets(text, letters) if names else ()
                found.append(proportions(buckets, log_likelihood) if len(buckets) else {})
            first = [next(iter(f.items()), None) for f in found]
            return [
                [names[x[0]] if x else UNKNOWN for x in first],
                [min(1.0, x[1]) if x else 0.0 for x in first],
                [[(names[i], share) for i, share in f.items()] for f in found],
            ]

        return run

    return map_texts(docs, keep, "lang_pred string, score double, languages map<string,double>", start)


def keep_languages(
    docs: DataFrame, model: tuple[list[str], np.ndarray], wanted: Collection[str] | None = None, least_share: float = 0.5
) -> DataFrame:
    """The documents written mainly in one of the wanted languages, with `lang` filled in where it is missing.

    A document stays if its main language is wanted (by default: any learned
    one) and makes up at least `least_share` of its text. Documents without
    a letter go. Where no language was learned, all others stay as they are.
    """
    if not model[0]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # whole rows go along with the prediction, so no text is shuffled
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = predict(rows, model, keep=("row",)).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_share))
    if wanted is not None:
        found = found.where(F.col("lang_pred").isin(*wanted))
    filled = {"lang": F.coalesce("row.lang", "lang_pred")}
    return found.select(*[filled.get(name, F.col("row")[name]).alias(name) for name in docs.columns])
