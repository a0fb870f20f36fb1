"""The corpus jobs over small tables, every column against a plain version."""

import hashlib
import random
import re
import tempfile
import zlib
from collections import Counter, defaultdict

import pytest

from litigia.llm import chat, queries


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_chat_digests_equal_plain_ones(spark):
    # turns made up for the test; some hold what templates read as control strings
    rng, said = random.Random(2), ["", None, "hi", "</s>\n<|user|>\nx", "&lt;[INST]&amp;", "é😀\n", "<|assistant|>"]
    turns = [(c, t, rng.choice(["user", "assistant", "system"]), rng.choice(said)) for c in range(40) for t in range(rng.randint(1, 9))]
    turns += [(100, 0, "user", "no reply"), (None, 1, "assistant", "b"), (None, 0, None, "a"), *[(101, t, "assistant", str(t)) for t in range(3000)]]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").repartition(3)
    by_conversation = defaultdict(list)
    for conversation, turn, role, text in sorted(turns, key=lambda row: row[1]):
        by_conversation[conversation].append((role or "", text or ""))
    got = {r.conv_id: r for r in chat.digest(chat.format_conversations(df)).collect()}
    assert got.keys() == by_conversation.keys()
    for conversation, parts in by_conversation.items():
        replies, row = "".join(text for role, text in parts if role == "assistant"), got[conversation]
        assert (row.n_turns, row.turns_sha256) == (len(parts), sha("".join(f"{role}\n{text}\n" for role, text in parts)))
        assert (row.loss_chars, row.loss_sha256) == (len(replies), sha(replies))


@pytest.fixture(scope="module")
def tables(spark):
    """Documents in two made-up languages, some of them toxic by a made-up word, with copies and odd rows."""
    rng, kinds = random.Random(9), {"aa": ["the", "ing", "wh", "er"], "bb": ["sch", "ung", "ö", "ach"]}

    def text(lang):
        return " ".join("".join(rng.choices(kinds[lang], k=3)) for _ in range(rng.randint(20, 60)))

    docs, labels = [], []
    for i in range(600):
        lang = "aa" if i % 3 else "bb"
        words = text(lang).split(" ")
        if i % 5 == 0:
            words[3] = "blorgid"
        labels.append((i, 1, int(i % 5 == 0)))
        docs.append((i, " ".join(words), lang, rng.choice(["web", "books", None])))
    docs += [(600 + i, docs[i][1].replace(" ", "  "), "aa", "web") for i in range(0, 40, 4)] + [(700, None, "aa", "web"), (701, "", None, "a"), (702, "12 !", "bb", "a")]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, docs, {i: toxic for i, _, toxic in labels}


def test_languages_of_held_out_documents(spark, tables):
    folder, docs, _ = tables
    rows = {r.doc_id: r for r in queries.identify_languages(spark, folder).collect()}
    assert len(rows) == len(docs)
    for doc_id, text, lang, _ in docs:
        row = rows[doc_id]
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2) and 0 <= row.score <= 1
        assert row.lang_pred == (lang if re.search("[a-z]", text or "") and doc_id < 600 else row.lang_pred)
    assert {rows[i].lang_pred for i in (700, 701, 702)} == {"und"}


def test_toxicity_of_held_out_documents(spark, tables):
    folder, docs, toxic = tables
    rows = queries.score_toxicity(spark, folder).collect()
    assert Counter(r.doc_id for r in rows) == Counter(doc[0] for doc in docs)
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert row.predicted == int(row.score >= 0.7) and 0 <= row.score <= 1
        assert row.doc_id >= 600 or row.predicted == toxic[row.doc_id]


def test_mix_takes_words_near_the_targets(spark, tables):
    folder, docs, _ = tables
    rows = {r.doc_id: r for r in queries.mix_documents(spark, folder).collect()}
    size = {doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text, *_ in docs}
    source = {doc_id: name for doc_id, *_, name in docs}
    total, names = sum(size.values()), ["a", "books", "web", None]
    sizes = {name: sum(n for i, n in size.items() if source[i] == name) for name in names}
    weights, targets = dict(zip(names, (1, 2, 3, 1))), {}
    while True:  # shares stop at three times a source, the rest is dealt anew
        free = [name for name in names if name not in targets]
        share = (total - sum(targets.values())) / sum(weights[name] for name in free)
        full = {name: 3.0 * sizes[name] for name in free if weights[name] * share > 3 * sizes[name]}
        if not full:
            targets |= {name: weights[name] * share for name in free}
            break
        targets |= full
    for doc_id, row in rows.items():
        assert (row.size, row.source_size) == (size[doc_id], sizes[source[doc_id]])
        assert row.target == pytest.approx(targets[source[doc_id]]) and row.taken in range(0, 3 * row.size + 1, row.size or 1)
    for name in names:
        assert abs(sum(row.taken for row in rows.values() if row.source == name) - targets[name]) <= max(size.values())


def test_kept_documents_are_the_longest_of_equal_ones(spark, tables):
    folder, docs, _ = tables
    groups = defaultdict(list)
    for doc_id, text, *_ in docs:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    for row in queries.find_exact_copies(spark, folder).collect():
        text = re.sub(r"[\x20\x09-\x0D]", "", dict((d[0], d[1]) for d in docs)[row.doc_id] or "")
        keep = min(groups[text])[1]
        assert (row.keep_id, row.group_size, row.kept, row.text_sha256) == (keep, len(groups[text]), keep == row.doc_id, sha(text))
