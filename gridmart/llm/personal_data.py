"""Find personal data by weak supervision: simple labelers vote, their reliabilities are estimated
by expectation-maximisation, and a classifier of spans is trained on the result."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.llm.arrow import map_batches
from gridmart.llm.storage import kept

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]")

# Looser shapes that may hold personal data all the same: written-out addresses, numbers with a
# wrong check digit or without a country code.
LOOSE = (
    re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64} ?[\[({] ?(?:at|AT|@) ?[\])}] ?[\w-]{1,63}(?: ?[\[({] ?(?:dot|DOT|\.) ?[\])}] ?|\.)[A-Za-z]{2,10}\b"),
    re.compile(r"(?<![\w:.])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![\w:])"),
    re.compile(r"(?<![\w.+-])[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![\w-])"),
    re.compile(r"(?<![\w.+(-])\(?0[0-9]{1,4}\)?[ /-][0-9]{3,4}[ -]?[0-9]{3,4}(?![\w-])"),
)
# Known values: common top-level domains, private networks and loopback, issuers' first digits,
# frequent country codes and the trunk prefix.
GAZETTEER = (
    re.compile(r"(?:com|org|net|edu|gov|info|io|de|fr|es|it|uk|eu)$", re.I),
    re.compile(r"(?:10|127|172|192|2[0-9a-f]{3})[.:]", re.I),
    re.compile(r"(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"),
    re.compile(r"(?:\+(?:1|33|34|39|44|49)|\(?0)"),
)
CUES = (
    re.compile(r"\b(?:e-?mail|mail|contact|write|courriel|correo)\b", re.I),
    re.compile(r"\b(?:ip|host|server|address|login|client)\b", re.I),
    re.compile(r"\b(?:card|visa|mastercard|credit|payment|carte|karte|tarjeta)\b", re.I),
    re.compile(r"\b(?:phone|tel|call|mobile|fax|téléphone|telefon|teléfono)\b", re.I),
)
AGAINST = re.compile(r"\b(?:order|version|isbn|issn|ref|id|no|serial|invoice|build)\b[ .:#]*$", re.I)
WINDOW = 40
ACCEPT = 0.9
FOUND = "doc_id bigint, kinds array<int>, starts array<int>, ends array<int>, base array<boolean>, votes array<int>, shapes array<int>"
FINAL = "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_spans string, spans string"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of LOCAL characters, ``@`` and a domain; linear for any text."""
    last = 0
    for match in DOMAIN.finditer(text):
        at = match.start()
        run = text[max(last, text.rfind("@", 0, at) + 1 if at else 0) : at]
        local = len(run) - len(run.rstrip(LOCAL))
        if local:
            yield at - local, match.end()
            last = match.end()


def passes_luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of each certain match, by kind and start; failing matches are dropped."""
    found = [(0, *span) for span in emails(text)] if "@" in text else []
    found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    for match in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", match[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *match.span()))
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return found


def disjoint(spans: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that ``spans`` cover together, in order."""
    starts, ends = [], []
    for start, end in sorted(spans):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def candidates(text: str) -> list[tuple[int, int, int, bool, int, int]]:
    """Base and looser spans: kind, start, end, whether base, the labelers' votes and the shape.

    Each labeler votes for (2), against (0) or not at all (1); votes are digits to base 3.
    """
    base = base_spans(text)
    starts, ends = disjoint([(start, end) for _, start, end in base])
    spans = [(*span, True) for span in base]
    for kind, pattern in enumerate(LOOSE):
        for match in pattern.finditer(text):
            # The last stretch that starts before the match ends is the only one that can reach into it.
            last = bisect_left(starts, match.end()) - 1
            if last < 0 or ends[last] <= match.start():
                spans.append((kind, *match.span(), False))
    rows = []
    for kind, start, end, certain in spans:
        value, before = text[start:end], text[max(0, start - WINDOW) : start]
        pattern = 2 if certain else 0
        listed = 2 if (GAZETTEER[kind].search if kind == 0 else GAZETTEER[kind].match)(value) else 0
        cue = 2 if CUES[kind].search(before) else 0 if AGAINST.search(before) else 1
        # What the classifier sees: the span's form and its neighbours, not the votes.
        digits = sum(c.isdigit() for c in value)
        size = min(3, len(value) // 8)
        alone = (start == 0 or not text[start - 1].isalnum()) and (end == len(text) or not text[end].isalnum())
        form = (digits * 4 // len(value) * 4 + size) * 8 + (" " in value) * 4 + bool(re.search(r"[\[({]", value)) * 2 + alone
        cued = 2 if cue == 2 else 0 if cue == 0 else 1
        rows.append((kind, start, end, certain, (pattern * 3 + listed) * 3 + cue, form * 3 + cued))
    return rows


def estimate_truth(votes: np.ndarray, times: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Chance that each combination of votes is personal data, by expectation-maximisation.

    ``votes`` has a column per labeler (0 against, 1 none, 2 for); ``times`` counts how often a
    combination occurs. Labelers start as somewhat reliable, which tells truth from its opposite.
    """
    labelers = votes.shape[1]
    # says[truth, labeler, vote]
    says = np.tile(np.array([[[0.6, 0.25, 0.15]], [[0.15, 0.25, 0.6]]]), (1, labelers, 1))
    prior, strength = 0.5, 5.0
    start = says * strength
    for _ in range(rounds):
        likely = np.stack([np.prod([says[truth, i, votes[:, i]] for i in range(labelers)], axis=0) for truth in (0, 1)])
        likely *= np.array([[1 - prior], [prior]])
        truth = likely[1] / likely.sum(axis=0)
        prior = (truth @ times + 1) / (times.sum() + 2)
        for side, weight in ((0, (1 - truth) * times), (1, truth * times)):
            sums = np.stack([np.bincount(votes[:, i], weight, minlength=3) for i in range(labelers)]) + start[side]
            says[side] = sums / sums.sum(axis=1, keepdims=True)
    return truth


def train_classifier(kinds: np.ndarray, shapes: np.ndarray, truth: np.ndarray, times: np.ndarray) -> dict[tuple[int, int], float]:
    """Chance per kind and shape, by naive Bayes over the parts of a shape with soft labels."""
    parts = np.stack([shapes // 96, shapes // 24 % 4, shapes // 12 % 2, shapes // 6 % 2, shapes // 3 % 2, shapes % 3], axis=1)
    chances = {}
    for kind in np.unique(kinds):
        rows = kinds == kind
        weights = np.stack([(1 - truth[rows]) * times[rows], truth[rows] * times[rows]])
        odds = np.full(rows.sum(), np.log((weights[1].sum() + 1) / (weights[0].sum() + 1)))
        for part in parts[rows].T:
            sums = np.stack([np.bincount(part, w, minlength=8) + 0.5 for w in weights])
            share = sums / sums.sum(axis=1, keepdims=True)
            odds += np.log(share[1, part] / share[0, part])
        chances |= {(int(kind), int(shape)): float(1 / (1 + np.exp(-odd))) for shape, odd in zip(shapes[rows], odds, strict=True)}
    return chances


def _written(spans) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


def _with_candidates(documents: DataFrame) -> DataFrame:
    def find():
        def columns(doc_ids, texts):
            rows = [list(zip(*found, strict=True)) if (found := candidates(text)) else [[]] * 6 for text in texts]
            return doc_ids, *([row[i] for row in rows] for i in range(6))

        return columns

    return map_batches(documents.select("doc_id", F.coalesce("text", F.lit(""))), find, FOUND)


def learn_spans(found: DataFrame) -> dict[tuple[int, int], float]:
    """The classifier's chance per kind and shape, from how often votes and shapes occur together."""
    spans = found.select(F.explode(F.arrays_zip("kinds", "votes", "shapes")).alias("span")).select("span.*")
    counted = spans.groupBy("kinds", "votes", "shapes").count().collect()
    kinds, votes, shapes, times = np.array([tuple(row) for row in counted], dtype=np.int64).reshape(-1, 4).T
    truth = np.zeros(len(kinds))
    for kind in np.unique(kinds):
        rows = kinds == kind
        truth[rows] = estimate_truth(np.stack([votes[rows] // 9, votes[rows] // 3 % 3, votes[rows] % 3], axis=1), times[rows])
    return train_classifier(kinds, shapes, truth, times)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Spans of emails, IP addresses, card and phone numbers in every whole text.

    Returns ``doc_id``, the number of certain spans per kind, ``base_spans`` with the certain ones
    and ``spans`` with those that the classifier adds, written ``kind:start:end``. Texts are read
    once; the corpus's counts per votes and shape, at most a few thousand rows, train the models.
    A NULL text is empty and has no spans; repeated rows and NULL ``doc_id`` stay rows.
    """
    found = _with_candidates(documents).transform(kept)
    chances = learn_spans(found)

    def choose():
        def columns(doc_ids, *lists):
            rows = []
            for doc_id, *parts in zip(doc_ids, *lists, strict=True):
                certain, every = [], []
                for kind, start, end, base, _, shape in zip(*parts, strict=True):
                    if base:
                        certain.append((kind, start, end))
                    if base or chances[kind, shape] >= ACCEPT:
                        every.append((kind, start, end))
                counts = [sum(span[0] == kind for span in certain) for kind in range(len(KINDS))]
                rows.append((doc_id, *counts, _written(certain), _written(every)))
            return zip(*rows, strict=True) if rows else [[]] * 7

        return columns

    return map_batches(found, choose, FINAL)


def redacted(text: str, chances: dict[tuple[int, int], float]) -> str:
    """``text`` with its personal data replaced by the kind in brackets."""
    parts, last = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e, base, _, shape in candidates(text) if base or chances.get((k, shape), 0) >= ACCEPT):
        if start >= last:
            parts += [text[last:start], f"[{KINDS[kind]}]"]
        last = max(last, end)
    return "".join(parts) + text[last:]


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` with the personal data in ``text`` replaced; all rows and columns stay."""
    chances = learn_spans(_with_candidates(documents))
    place = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text and redacted(text, chances) for text in batch.column(place).to_pylist()]
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return documents.mapInArrow(run, documents.schema)
