import math
import random
import re
import zlib
from collections import Counter

import pytest

from gridmart.llm import language_model, personal_data, toxicity
from gridmart.llm.lexicon import FuzzyLexicon

SCHEMA = "doc_id bigint, text string, score string, toxic string, held_out int"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "x", "y", 1) for i, text in rows], SCHEMA)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_lexicon_finds_all_words_within_one_edit():
    rng = random.Random(1)
    terms = ["abcab", "abcba", "aabbcc", "cab", "bacbac"]
    lexicon = FuzzyLexicon(terms)
    for _ in range(5000):
        word = "".join(rng.choice("abc") for _ in range(rng.randrange(8)))
        near = [(d, i) for i, term in enumerate(terms) if (d := distance(word, term)) <= (len(term) >= 5)]
        assert lexicon.find(word) == (min(near)[::-1] if near else None)


# Made-up insults and filler words.
def toxic_table(rng, count):
    filler = [f"word{i}" for i in range(300)]
    for i in range(count):
        words = rng.choices(filler, k=40)
        if toxic := int(rng.random() < 0.3):
            words[rng.randrange(40)] = rng.choice(["blorghead", "snivelwit", "drubbface"])
        yield i, " ".join(words), toxic


def test_toxicity_on_held_out_misspelled_and_quoted_texts(spark):
    rows = list(toxic_table(random.Random(2), 600))
    extra = [(10_000, "you blorgheat indeed"), (10_001, "the report quoted \"blorghead\" once"), (10_002, None), (10_003, ""), (None, "you snivelwit")]
    docs = documents(spark, [row[:2] for row in rows] + extra + [rows[0][:2]])
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows] + [(None, 1), (3, None)], "doc_id bigint, toxic int")
    found = toxicity.score_documents(docs, labels).collect()
    assert len(found) == len(rows) + len(extra) + 1
    by_id = {row["doc_id"]: row for row in found}
    held_out = [i for i, *_ in rows if zlib.crc32(str(i).encode()) % 4 == 2]
    assert held_out and all(by_id[i]["held_out"] == (i in held_out) for i, *_ in rows)
    assert all(by_id[i]["predicted"] == toxic for i, _, toxic in rows)
    assert by_id[10_000]["predicted"] == 1 and by_id[None]["predicted"] == 1
    assert by_id[10_001]["score"] < by_id[10_000]["score"] and by_id[10_002]["score"] == by_id[10_003]["score"] < 0.3
    nothing = toxicity.score_documents(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert {row["predicted"] for row in nothing.collect()} == {0}


def test_rare_terms_are_learned_and_copies_prove_nothing(spark):
    rng = random.Random(8)
    filler = [f"word{i}" for i in range(300)]
    rows = [(i, " ".join(rng.choices(filler, k=20)), 0) for i in range(4000)]
    rows += [(5000 + i, " ".join([*rng.choices(filler, k=10), "blorghead", *rng.choices(filler, k=10)]), 1) for i in range(25)]
    # One made-up rant, copied often and with its end changed each time.
    rows += [(6000 + i, f"copied rant about turnips {rng.choice(filler)}", 1) for i in range(200)]
    terms = toxicity.fit(spark.createDataFrame(rows, "doc_id bigint, text string, toxic int").select("text", "toxic")).terms
    assert "blorghead" in terms and not {"copied", "rant", "about"} & set(terms)


def test_scores_equal_a_plain_search(spark):
    rng = random.Random(9)
    rows = list(toxic_table(rng, 300))
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id bigint, text string, toxic int").select("text", "toxic"))
    lexicon = FuzzyLexicon(model.terms)
    parts = [*model.terms, "blorgheat", "snivelwitt", "plain", '"', "said", "\n", "x" * 70, "“", "”", ","]
    for _ in range(500):
        text = " ".join(rng.choices(parts, k=rng.randrange(15)))
        sums = [{}, {}]
        for match in re.finditer(r"[^\W_]+", text):
            near = [(d, i) for i, term in enumerate(model.terms) if (d := distance(match[0], term)) <= (len(term) >= 5)]
            if near:
                edits, term = min(near)
                side = sums[toxicity.is_quoted(text, *match.span(), text[: match.start()].count('"'))]
                side[term] = max(side.get(term, 0), (model.fuzzy if edits else model.exact)[term])
        plain, quoted = (min(toxicity.MOST_EVIDENCE, sum(side.values())) for side in sums)
        bias, *weights = model.weights
        assert model.score(lexicon, text) == pytest.approx(1 / (1 + math.exp(-(bias + weights[0] * plain + weights[1] * quoted))))


def test_hits_in_a_very_long_text():
    lexicon = FuzzyLexicon(["blorghead"])
    found = toxicity.hits(lexicon, 'a "blorghead" and a blorghead, ' * 40_000)
    assert len(found) == 80_000 and [quoted for *_, quoted in found[:4]] == [True, False, True, False]
    text = "call +1 202 555 0143 or 030 123 4567 now; " * 25_000
    spans = personal_data.candidates(text)
    assert sum(span[3] for span in spans) == sum(not span[3] for span in spans) == 25_000


def test_stretches_cover_what_their_spans_cover():
    rng = random.Random(10)
    for _ in range(500):
        spans = [(start, start + rng.randrange(1, 6)) for start in rng.choices(range(40), k=rng.randrange(8))]
        starts, ends = personal_data.disjoint(spans)
        covered = {at for start, end in spans for at in range(start, end)}
        assert covered == {at for start, end in zip(starts, ends, strict=True) for at in range(start, end)}
        assert all(end < start for end, start in zip(ends, starts[1:], strict=False))


PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
)


def test_base_spans_equal_the_patterns():
    rng = random.Random(4)
    parts = ["a", "x.y", "@", "@b.de", ".", "_", "+49", " (0)", "12", "255", "256", "1.2.3.4", "4111 1111-1111 1111", "378282246310005", " ", "-", "é", "\n", "+1 202 555 0143"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        expected = []
        for kind, pattern in enumerate(PATTERNS):
            for match in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", match[0])
                luhn = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0
                good = (True, all(int(p) < 256 for p in match[0].split(".")) if kind == 1 else True, 13 <= len(digits) <= 19 and luhn, 9 <= len(digits) <= 15)
                if good[kind]:
                    expected.append((kind, *match.span()))
        assert sorted(personal_data.base_spans(text)) == expected
    assert personal_data.base_spans("a" * 200_000 + "1" * 200_000 + "@" * 50_000) == []


# Made-up people and numbers.
def test_personal_data_adds_spans_and_redacts(spark):
    certain = [(i, f"write an email to user{i}@mail.example.com or call phone +1 202 555 01{i:02d} now") for i in range(60)]
    loose = [(100 + i, f"write an email to user{i} [at] mail{i} [dot] com please") for i in range(20)]
    docs = documents(spark, [*certain, *loose, (200, None), (201, ""), (None, "ip 10.0.0.1"), (202, "nothing, 12 of 30")])
    found = {row["doc_id"]: row for row in personal_data.find_personal_data(docs).collect()}
    assert len(found) == 84
    assert all((found[i]["n_email"], found[i]["n_phone"]) == (1, 1) and found[i]["spans"].startswith("email:18:") for i, _ in certain)
    assert all(found[i]["base_spans"] == "" for i, _ in loose) and found[None]["spans"] == "ip:3:11"
    assert found[200]["spans"] == found[201]["spans"] == found[202]["spans"] == ""
    clean = personal_data.redact(docs)
    assert clean.columns == docs.columns
    texts = {row["doc_id"]: row["text"] for row in clean.collect()}
    assert texts[7] == "write an email to [email] or call phone [phone] now"
    assert (texts[200], texts[201], texts[None], texts[202]) == (None, "", "ip [ip]", "nothing, 12 of 30")
    assert personal_data.find_personal_data(documents(spark, [])).count() == 0
    assert personal_data.redact(documents(spark, [])).count() == 0


def test_labelers_that_agree_are_believed():
    import numpy as np

    votes = np.array([[2, 2, 2], [2, 2, 1], [0, 0, 1], [0, 0, 0], [0, 2, 0]])
    truth = personal_data.estimate_truth(votes, np.array([50, 40, 60, 50, 5]))
    assert truth[0] > 0.95 and truth[1] > 0.9 and max(truth[2:]) < 0.5


@pytest.fixture(scope="module")
def scored(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choice(["The cat sat", "a dog ran", "on mats", f"rare{rng.randrange(400)}"]) for _ in range(30))) for i in range(300)]
    rows += [(1000, None), (1001, ""), (1002, "unknown\x0bwords only")]
    return rows, {row["doc_id"]: row for row in language_model.score_documents(documents(spark, rows)).collect()}


def test_language_model_counts_and_base(scored):
    rows, found = scored
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), None] for i, text in rows}
    counts = Counter()
    for i, words in tokens.items():
        if zlib.crc32(str(i).encode()) % 10:
            counts.update(words)
    total = sum(counts.values())
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        row = found[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert row["base_score"] == pytest.approx(base) and row["held_out"] == (zlib.crc32(str(i).encode()) % 10 == 0)


def test_language_model_beats_word_counts_on_held_out_texts(scored):
    held_out = [row for row in scored[1].values() if row["held_out"]]
    assert sum(row["score"] for row in held_out) > sum(row["base_score"] for row in held_out)
    assert all(row["score"] < 0 for row in held_out)


def test_language_model_of_no_and_untaught_texts(spark):
    assert language_model.score_documents(documents(spark, [])).count() == 0
    row = language_model.score_documents(documents(spark, [(None, "a b"), (None, "a b")])).collect()
    assert len(row) == 2 and row[0]["train_tokens"] == 0 and row[0]["score"] <= 0


def test_language_model_uses_two_words_of_context(spark):
    rng = random.Random(7)
    # The word after "mid" depends on the one before it: one free choice a phrase, not two.
    rows = [(i, " ".join(rng.choice(["l1 mid r1", "l2 mid r2"]) for _ in range(100))) for i in range(200)]
    held_out = [row for row in language_model.score_documents(documents(spark, rows)).collect() if row["held_out"]]
    assert held_out and sum(row["score"] for row in held_out) / len(held_out) > 1.3 * 100 * math.log10(1 / 2)
