"""Hard negatives, filter audits and secret scans against plain versions."""

import base64
import hashlib
import json
import random
import re
from itertools import permutations

import numpy as np
import pytest

from litigia.llm import credentials, filter_audit, hard_negatives, queries


@pytest.mark.parametrize("shape", [(1, 1, 1), (17, 33, 65), (64, 64, 64), (70, 19, 131), (0, 40, 40)])
def test_strassen_equals_a_plain_product(shape):
    rng, (m, k, n) = np.random.default_rng(3), shape
    for most in (100, 1 << 29):
        a, b = rng.integers(-most, most, (m, k)), rng.integers(-most, most, (k, n))
        assert (hard_negatives.strassen(a, b) == a @ b).all()


def plain_negatives(rows, anchors):
    """Every anchor, positive and negative by sorting all scores."""
    found = []
    for name, label, vector in rows:
        if name not in anchors:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), other, l) for other, l, v in rows if other != name and len(v) == len(vector))
        for minus, positive, _ in [s for s in scores if s[2] == label][:5]:
            fit = [s for s in scores if s[2] != label and 50 * -minus <= 100 * -s[0] <= 95 * -minus][:3]
            found += [(name, positive, place, other, -minus, -score) for place, (score, other, _) in enumerate(fit, 1)]
    return found


@pytest.mark.parametrize("rows_in_tile", [hard_negatives.TILE_ROWS, 30])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, rows_in_tile):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", rows_in_tile)
    rng = random.Random(5)
    rows = [(i, i % 4, [rng.randint(-3, 4) for _ in range(6)]) for i in range(200)] + [(900, 1, [5, 5]), (901, 2, [4, 5]), (902, 1, [5, 5])]
    table = [(i, label, [x / 256 + 0.001 for x in v], "x") for i, label, v in rows]
    nan, inf = float("nan"), float("inf")
    odd = [(300, 0, None), (301, 0, []), (302, 0, [nan] * 6), (303, 0, [inf] * 6), (304, 0, [None] * 6), (305, None, [1.0] * 6), (None, 0, [1.0] * 6), (306, 0, [1e12] * 6)]
    table += table[:20] + [(*row, "x") for row in odd]
    df = spark.createDataFrame(table, "vec_id long, label int, embedding array<double>, rank string")
    got = sorted(map(tuple, hard_negatives.mine_hard_negatives(df, df.vec_id % 10 == 0).collect()))
    assert len(got) > 100 and got == sorted(plain_negatives(rows, {i for i, *_ in rows if i % 10 == 0}))
    assert hard_negatives.mine_hard_negatives(df.limit(0), df.vec_id % 10 == 0).count() == 0


def plain_audit(docs, labels):
    """Applies the filters one after the other, for every source and order."""
    fails = {}
    for row, (name, text, source) in enumerate(docs):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = (
            len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            bool(re.search(r"[#$%&*|]", text)), any(n is not None and name is not None and n < name and (t or "") == text for n, t, _ in docs),
        )
        fails[row] = {letter for letter, failed in zip("ABCDE", checks) if failed}
    good, toxic = ({n for n, *marks in labels if marks[k] == 1} for k in (0, 1))
    result = {}
    for part in {source or "" for *_, source in docs}:
        mine = [row for row, (*_, source) in enumerate(docs) if (source or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(mine)
            for step, letter in enumerate(order, 1):
                removed = {row for row in left if letter in fails[row]}
                failing = [row for row in mine if letter in fails[row]]
                left -= removed
                shapley[letter] += len(removed)
                marks = [sum(docs[row][0] in marked for row in removed) for marked in (good, toxic)]
                result[part, "".join(order), step] = [len(left), len(removed), len(failing) - len(removed), sum(fails[r] == {letter} for r in mine), *marks]
        for (p, order, step), counts in result.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return {key: tuple(counts) for key, counts in result.items()}


def test_filter_audit_equals_a_replay(spark):
    rng = random.Random(7)
    pool = [None, "", "  ", "few words", "A" * 30, "long " * 60, " ".join(f"w{i}" for i in range(50)), " ".join(f"w{i}" for i in range(60)) + " 5%", "WORD " * 70 + "#", "\x1cé " * 49]
    pool += [" ".join(rng.choice("abcdefgh") * rng.randint(1, 9) for _ in range(rng.randint(40, 90))) for _ in range(20)]
    docs = [(i, rng.choice(pool), rng.choice(["a", "b", None, ""])) for i in range(150)]
    docs += docs[:12] + [(None, "few words", "a"), (None, "only here", "c")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 150, 2)]
    df = spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, source string, fails int").repartition(3)
    marks = spark.createDataFrame([*labels, labels[0], (None, 1, 1), (999, 1, 1)], "doc_id long, quality int, toxic int")
    got = {tuple(row[:3]): tuple(row[3:]) for row in map(tuple, filter_audit.audit_filters(df, marks).collect())}
    assert got == plain_audit(docs, labels) and len(got) == 4 * 600
    assert filter_audit.audit_filters(df.limit(0), marks).count() == 0


def tagged(tag, *parts):
    """Encodes a value for a key made up here."""
    content = b"".join(parts)
    size = bytes([len(content)]) if len(content) < 128 else b"\x82" + len(content).to_bytes(2, "big")
    return bytes([tag]) + size + content


def counted(*parts):
    return b"".join(len(part).to_bytes(4, "big") + part for part in parts)


# Keys and tokens made up for this test: right in structure, random in content.
NUMBERS = [random.Random(11).randbytes(60) for _ in range(8)]
RSA_KEY = tagged(0x30, tagged(2, b"\0"), *[tagged(2, number) for number in NUMBERS])
WRAPPED_KEY = tagged(0x30, tagged(2, b"\0"), tagged(0x30, tagged(6, b"\x2a\x03"), tagged(5)), tagged(4, RSA_KEY))
SSH_KEY = credentials.OPENSSH + counted(b"none", b"none", b"") + (1).to_bytes(4, "big") + counted(b"public", NUMBERS[0])


def sealed(header, claims='{"sub": "x"}'):
    return ".".join(base64.urlsafe_b64encode(part.encode()).decode().rstrip("=") for part in (header, claims, "signature"))


def test_structure_confirms_keys_and_tokens():
    def kinds(text):
        return [kind for kind, *_ in credentials.find_secrets(text)]

    for key in (RSA_KEY, WRAPPED_KEY, SSH_KEY):
        encoded = base64.b64encode(key).decode()
        assert credentials.find_secrets(f"é😀 {encoded}.") == [("private_key", 3, 3 + len(encoded))]
        assert kinds(base64.b64encode(key[:-1]).decode()) == kinds(base64.b64encode(key + b"\0").decode()) == []
        block = "-----BEGIN PRIVATE KEY-----\n" + "\n".join(re.findall(".{1,64}", encoded)) + "\n-----END PRIVATE KEY-----"
        assert credentials.find_secrets(f"a {block} b") == [("private_key", 2, 2 + len(block))]
        assert kinds(base64.b64encode(block.encode()).decode()) == ["private_key"]
    assert kinds(RSA_KEY.hex()) == ["hex", "private_key"] and kinds(RSA_KEY.hex().upper()) == ["private_key"]
    assert kinds(sealed('{"alg": "HS256"}')) == ["signed_token"]
    assert kinds(sealed('{"alg": "none"}')) == kinds(sealed('{"typ": "JWT"}')) == kinds(sealed('{"alg": "HS256"}', "[1]")) == []
    assert kinds(base64.b64encode(random.Random(1).randbytes(600)).decode()) == kinds("x" * 100_000) == []


def plain_spans(text):
    rules = (
        ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
        ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16), ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
    )
    spans = [(m.start(), k, kind, m.end()) for k, (kind, rule, fits) in enumerate(rules) for m in re.finditer(rule, text, re.ASCII) if fits(m)]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_secret_query_equals_its_patterns(spark, tmp_path):
    # values made up for this test
    texts = [
        None, "", 'Password: "abc', "PASSWORD=hunter2hunter2 tokens:12345678", "secret=api_key: 'abcdefgh1'", "é api-key=12345678 apikey = 12345678",
        "😀 AKIA" + "Q7" * 8 + " AKIAAKIA12 " + "deadbeef" * 5, "token=" + "deadbeef" * 4 + "x", "secret" + " " * 5000, "paſſword=12345678", sealed('{"alg": "HS256"}'),
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(0, None, "x")], "doc_id long, text string, secrets string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.scan_secrets(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        spans = plain_spans(texts[row.doc_id] or "")
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(s[0] == kind for s in spans) for kind in ("assign", "access", "hex"))
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert row.spans == listed or "signed_token" in row.spans
    assert json.loads(base64.b64decode(texts[-1].split(".")[0] + "==")) == {"alg": "HS256"}
