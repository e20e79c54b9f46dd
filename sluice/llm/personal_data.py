"""Personal data in documents, by weak supervision.

Patterns find e-mail addresses, IP addresses, card and phone numbers; these
spans always count.  No pattern settles whether a long mixed run of letters and
digits is a credential, two capitalised words are somebody's name, a number with
some words is an address, or grouped digits are a telephone number.  Four
labelers (form, lists of names, street words, prefixes and endings, words before
the span, variety of characters) vote on every candidate or abstain.
Expectation-maximisation estimates how reliable each labeler is from their
agreement alone, and the resulting soft labels train a logistic classifier over
votes and span features, which decides on the candidates.

Candidates with equal votes and features are counted together, so what is
gathered for training has a fixed bound.
"""

from __future__ import annotations

import hashlib
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sluice.llm.common import map_batches, read_table, texts

KINDS = ("email", "ip", "card", "phone", "secret", "name", "address", "number")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only begin where its run of digits does, which keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"(?<![0-9])[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# These begin with the characters a match can begin with, and look back only from there: that makes them fast.
SECRET = re.compile(r"[A-Za-z0-9_](?<![A-Za-z0-9_].)[A-Za-z0-9_]{15,}")
NAME = re.compile(r"[A-Z](?<!\w.)[a-z]{2,}(?<!\bDear)(?<!\bContact)(?<!\bHerr)(?<!\bFrau)(?: [A-Z]\.)? [A-Z][a-z]{2,}(?:-[A-Z][a-z]+)?(?!\w)")
NUMBERED_STREET = re.compile(r"[0-9](?<![\w.].)[0-9]{0,4} (?:[A-Z][a-z]+ ){1,3}[A-Z][a-z]+\b")
STREET_AND_NUMBER = re.compile(r"[A-Z](?<!\w.)[a-z]+stra(?:ß|ss)e [0-9]{1,4}(?!\w)")
NUMBER = re.compile(r"[(0-9](?<![\w+.-].)(?:(?<=\()[0-9]{2,5}\) ?|(?<=[0-9])[0-9]{1,4}[ /.-])[0-9]{3,4}[ .-]?[0-9]{3,4}(?![\w-]|\.[0-9])")
# Keys with hyphens, looked for only where one of their beginnings is.
HYPHENATED_KEY = re.compile(r"(?<![A-Za-z0-9_])(?:xox[abprs]|glpat|sk-ant|sk-proj)-[A-Za-z0-9_-]{10,}")
HYPHENATED = ("xox", "glpat-", "sk-")
# Beginnings of issued keys.
KEY_PREFIXES = ("AKIA", "ASIA", "ghp_", "gho_", "github_pat_", "glpat-", "sk_live_", "sk_test_", "sk-ant-", "sk-proj-", "xoxa-", "xoxb-", "xoxp-", "xoxr-", "xoxs-", "AIza")
# Frequent given names in English, German, French and Spanish.
GIVEN_NAMES = frozenset(
    """
    Alexander Alice Amanda Andrea Andreas Andrew Angela Anna Anthony Antonio Barbara Benjamin Brian Camille Carlos Carmen
    Caroline Catherine Charles Charlotte Christian Christine Christopher Claire Claudia Daniel David Deborah Diego Dorothy
    Edward Elizabeth Emily Emma Eric Felix Fernando Francisco Frank Gabriel George Guillaume Hannah Heinrich Helen Henry
    Isabel Jack Jacob James Javier Jean Jennifer Jessica Joan John Jonathan Jorge Joseph Juan Julia Julien Karen Katharina
    Kathleen Kevin Klaus Laura Lisa Louis Lucas Luis Manuel Margaret Maria Marie Mark Martin Mary Matthew Melissa Michael
    Michelle Miguel Monika Nancy Nathalie Nicholas Nicolas Olivia Pablo Patricia Patrick Paul Peter Petra Philippe Pierre
    Rachel Rebecca Richard Robert Ruth Sandra Sarah Sebastian Sofia Sophie Stefan Stephen Steven Susan Teresa Thomas Timothy
    Ursula Victoria William Wolfgang
    """.split()
)
STREET_WORDS = ("Street", "Avenue", "Road", "Lane", "Drive", "Boulevard", "Court", "Square", "Terrace", "Highway")
# Words that announce personal data, and those that announce names.
CUES = re.compile(r"(password|passwd|pwd|secret|token|key|credential|auth|mail|contact|call|phone|tel|card|address|mobile|fax|lives at|ship to)\W{0,6}$", re.IGNORECASE)
NAME_CUES = re.compile(r"(?<!\w)(Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Dear|name is|name|Name|contact|Contact|signed|Sincerely|Regards)\W{1,3}$")
ENDINGS = (".com", ".org", ".net", ".edu", ".gov", ".de", ".fr", ".es", ".uk")


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def luhn(digits: str) -> bool:
    doubled = [int(x) for x in digits[::-1]]
    return sum(x if k % 2 == 0 else sum(divmod(2 * x, 10)) for k, x in enumerate(doubled)) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost matches of EMAIL, looked for around each @ only."""
    found, floor, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (match := EMAIL.match(text, start)):
            found.append(match.span())
            floor = match.end()
        at = text.find("@", max(at + 1, floor))
    return found


def patterned(text: str) -> list[Span]:
    """The spans that patterns settle, by start and then kind."""
    found = [Span(start, 0, end) for start, end in emails(text)]
    found += [Span(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(x) < 4 and int(x or "0") <= 255 for x in (part.lstrip("0") for part in m[0].split(".")))]
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = re.sub("[^0-9]", "", match[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append(Span(match.start(), 2, match.end()))
    found += [Span(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= sum(x.isdigit() for x in m[0]) <= 15]
    return sorted(found)


def candidates(text: str, settled: list[Span]) -> list[Span]:
    """What may be a credential, name, address or telephone number, outside the settled spans.

    Two capitalised words are common, and so are grouped digits: they are
    candidates only if a list, a bracketed area code or the words before speak
    for them.
    """
    found = [Span(match.start(), 4, match.end()) for match in SECRET.finditer(text) if not match[0].isalpha() and not match[0].isdigit()]
    found += [Span(match.start(), 5, match.end()) for match in NAME.finditer(text) if match[0].split()[0] in GIVEN_NAMES or NAME_CUES.search(text, max(0, match.start() - 24), match.start())]
    found += [Span(match.start(), 6, match.end()) for match in NUMBERED_STREET.finditer(text) if match[0].endswith(STREET_WORDS)]
    if "stra" in text:
        found += [Span(match.start(), 6, match.end()) for match in STREET_AND_NUMBER.finditer(text)]
    if any(beginning in text for beginning in HYPHENATED):
        found += [Span(match.start(), 4, match.end()) for match in HYPHENATED_KEY.finditer(text)]
    found += [Span(match.start(), 7, match.end()) for match in NUMBER.finditer(text) if match[0][0] == "(" or CUES.search(text, max(0, match.start() - 24), match.start())]
    free, taken = [], iter(sorted(settled))
    ahead, end = next(taken, None), 0
    for span in sorted(found):
        while ahead and ahead.start < span.end:
            end, ahead = max(end, ahead.end), next(taken, None)
        if span.start >= end:
            free.append(span)
            end = span.end
    return free


def described(text: str, span: Span) -> tuple[int, ...]:
    """Kind, the four labelers' votes (1 yes, 0 no, 2 abstains), and the buckets of length and digit share."""
    own, before = text[span.start : span.end], text[max(0, span.start - 24) : span.start]
    digits = sum("0" <= x <= "9" for x in own) / len(own)
    mixed = sum(a.isdigit() != b.isdigit() for a, b in zip(own, own[1:])) >= 3
    cue = bool((NAME_CUES if span.kind == 5 else CUES).search(before))
    form = 1 if span.kind in (0, 1, 2, 3, 5, 6) or mixed else 0
    known = 1 if own.startswith(KEY_PREFIXES) or span.kind == 6 or (span.kind == 0 and own.endswith(ENDINGS)) or (span.kind == 5 and own.split()[0] in GIVEN_NAMES) else 2
    context = 1 if cue or (span.kind < 5 and before.endswith(("=", '= "'))) else 2
    variety = 1 if len(set(own)) >= min(8, len(own) // 2) else 0
    return span.kind, form, known, context, variety, min(len(own) // 8, 7), int(digits * 4)


FIELDS = ("kind", "form", "known", "context", "variety", "size", "digits")
VOTES = slice(1, 5)


def reliabilities(rows: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that each row is personal data, from the labelers' agreement (Dawid and Skene's model)."""
    votes = rows[:, VOTES]
    truth = np.clip(((votes == 1).sum(axis=1) + 0.5) / ((votes < 2).sum(axis=1) + 1), 0.05, 0.95)
    for _ in range(rounds):
        logs = np.zeros((2, len(rows)))
        for side, share in enumerate((1 - truth, truth)):
            weight = share * counts
            logs[side] = np.log((weight.sum() + 1) / (counts.sum() + 2))
            for labeler in votes.T:
                chance = np.bincount(labeler, weights=weight, minlength=3) + 1
                # A labeler is taken to be right more often than not.
                chance[side] = max(chance[side], chance[1 - side])
                logs[side] += np.log(chance / chance.sum())[labeler]
        truth = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -40, 40)))
    return truth


def one_hot(rows: np.ndarray) -> np.ndarray:
    return np.concatenate([np.ones((len(rows), 1)), *(np.eye(8)[column] for column in rows.T)], axis=1)


def classifier(rows: np.ndarray, counts: np.ndarray, steps: int = 500) -> np.ndarray:
    """Logistic weights over ``one_hot`` features, fitted to the soft labels."""
    truth, inputs = reliabilities(rows, counts), one_hot(rows)
    weights, share = np.zeros(inputs.shape[1]), counts / counts.sum()
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-inputs @ weights))
        weights -= 2.0 * (inputs.T @ ((guess - truth) * share) + 1e-4 * weights)
    return weights


def train(docs: DataFrame) -> np.ndarray:
    """The span classifier, from the candidates of all documents; all zeros if there are none."""

    def step(batch: pa.RecordBatch):
        rows = [described(text, span) for text in batch.column("text").to_pylist() for settled in [patterned(text)] for span in settled + candidates(text, settled)]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int32()) for x in (zip(*rows) if rows else [[]] * len(FIELDS))], list(FIELDS))

    counted = map_batches(texts(docs), step, ", ".join(f"{name} int" for name in FIELDS)).groupBy(*FIELDS).count().orderBy(*FIELDS).collect()
    if not counted:
        return np.zeros(1 + 8 * len(FIELDS))
    table = np.array([tuple(row) for row in counted])
    return classifier(table[:, :-1], table[:, -1].astype(float))


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[span.kind]}:{span.start}:{span.end}" for span in spans)


def personal_data(docs: DataFrame) -> DataFrame:
    """Counts and places (``kind:start:end`` in code points, end exclusive) of personal data in every document.

    A null text counts as empty.  Repeated rows get equal results, and other
    columns are ignored.
    """
    weights = train(docs)

    def step(batch: pa.RecordBatch):
        rows = []
        for text in batch.column("text").to_pylist():
            base = patterned(text)
            more = candidates(text, base)
            if more:
                sure = one_hot(np.array([described(text, span) for span in more])) @ weights > 0
                more = [span for span, yes in zip(more, sure) if yes]
            kinds = [span.kind for span in base]
            rows.append((*(kinds.count(k) for k in range(4)), hashlib.sha256(written(base).encode()).hexdigest(), written(sorted(base + more))))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, kind) for x, kind in zip(zip(*rows), [pa.int64()] * 4 + [pa.string()] * 2))], ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return map_batches(texts(docs), step, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_data(read_table(spark, tables_dir, "documents"))
