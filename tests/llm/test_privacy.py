"""Spans equal plain regular expression matches; revealing terms are found and replaced."""

import hashlib
import random
import re

from sonara.llm import privacy

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def passes(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "phone":
        return 8 <= len(digits) <= 15
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return True


def plain_spans(text):
    return [f"{k}:{m.start()}:{m.end()}" for k, p in PLAIN.items() for m in re.finditer(p, text or "") if passes(k, m[0])]


def made_up_texts():
    """Invented addresses and numbers, whole, broken and run together."""
    rng = random.Random(6)
    texts = [None, "", "é a@b.c@d.e x_@y.zz", "a@b-c.d_e@f.gh", "1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.255", "1.2.3.256",
             "4111 1111 1111 1111 5 and 4111-1111-1111-1111", "+1 (456) 555-2186, +12 34", "x" * 50_000 + "@", "7 " * 9000,
             "@@ a@b a@b. .@a.b", "東京 4111111111111111 né@x.org"]
    parts = ["a", "b.", "@", "x.yy", "1", "22", "255", ".", " ", "-", "+", "(", ")", "é", "4111111111111111", "\n", "@m.org"]
    return texts + ["".join(rng.choice(parts) for _ in range(40)) for _ in range(300)]


def test_base_spans(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, spans string, kind int")
    rows = privacy.span_digests(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = plain_spans(texts[row.doc_id])
        assert [s for s in row.spans.split(",") if s and not s.startswith("term")] == want, texts[row.doc_id][:80]
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert row.n_ip == sum(s.startswith("ip") for s in want)
    assert privacy.span_digests(docs.limit(0)).collect() == []


def test_revealing_terms(spark):
    # Invented people: Quillon always comes with one address, Report with many.
    words = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda".split()
    rng = random.Random(7)
    rows = [f"{rng.choice(words)} {rng.choice(words)} Quillon q.one@mail.org {rng.choice(words)} report" for _ in range(12)]
    rows += [f"{rng.choice(words)} report p{i}@mail.org {rng.choice(words)}" for i in range(60)]
    rows += ["the same Copied words c@mail.org again"] * 30 + [" ".join(rng.sample(words, 8)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = dict(privacy.sanitise(docs).collect())
    assert len(got) == len(rows)
    for i, text in enumerate(rows):
        want = re.sub(r"[a-z0-9.]+@mail\.org", "[email]", text)
        assert got[i] == want.replace("Quillon", ""), text


def test_terms_far_from_the_address(spark):
    # Invented people: Quillon is named far from the address and twice, Marlowe in a fixed contact block.
    rng = random.Random(3)

    def some(n):
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(2)) for _ in range(n))
    block = "for all questions about this text please write to our dear colleague Marlowe at m.two@mail.org who will answer each letter within some days or weeks"
    rows = [f"{some(60)} Quillon {some(60)} q.one@mail.org {some(60)} quillon, {some(9)}" for _ in range(10)]
    rows += ["one Copied passage has Quillon and q.one@mail.org in it"] * 14
    rows += [f"{some(80)} {block} {some(80)}" for _ in range(10)] + [some(50) for _ in range(300)]
    got = dict(privacy.sanitise(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect())
    for i in range(24):
        assert "quillon" not in got[i].lower() and "[email]" in got[i]
    assert "Copied passage" in got[12]
    assert all("Marlowe" not in got[i] for i in range(24, 34))
    assert all(got[i] == rows[i] for i in range(34, len(rows)))


def test_long_contact_lists(spark):
    # Invented people: three letters list them, each in another order, so each name gives away every address.
    names = ["".join("abcdefghij"[int(c)] for c in f"{i:06d}") for i in range(1500)]
    rng = random.Random(4)
    rows = [" ".join(f"{name} {name}@mail.org" for name in rng.sample(names, len(names))) for _ in range(3)]
    rows += [" ".join(rng.choice(["red", "blue", "old", "new"]) for _ in range(20)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    scratch = privacy.Scratch(spark, "test")
    got = privacy.revealing_terms(docs, scratch.keep(privacy.personal_data(docs), "found"), scratch).collect()
    assert [r.doc_id for r in sorted(got)] == [0, 1, 2]
    assert all(sorted(r.general) == names for r in got)
