"""Secrets in texts: known formats, and strings that look random rather than like an identifier."""

from __future__ import annotations

import codecs
import random
import re
import string
from base64 import b64decode
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotbreak.llm.common import map_batches, text_of, text_slices

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
#: Runs are taken whole, so asking for the least length in the pattern finds the same matches as checking it afterwards.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
IDENTIFIER = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Long strings whose form shows what they are: identifiers of records, and anything in a link.
UUID = re.compile(r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
LINK = re.compile(r"https?://[^\s\"'<>]+")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
SPAN = "array<struct<kind:string,start:int,end:int>>"
CODES = np.zeros(128, np.int64)
CODES[[ord(c) for c in ALPHABET]] = np.arange(1, len(ALPHABET) + 1)
#: Alphabets in which keys are issued: base62, base64 and its form for addresses, and one case with digits.
KEY_ALPHABETS = tuple(a + string.digits for a in (string.ascii_letters, string.ascii_letters + "+/", string.ascii_letters + "-_", string.ascii_uppercase, string.ascii_lowercase))
#: Words of which ordinary identifiers are made, in several languages.
WORDS = """
    account action address agent array author average backup balance batch binary block branch buffer build button cache calendar category channel
    character client cluster code collection column command comment commit config connection content context controller country create currency
    customer data database default delete description device directory document download driver element email enable engine error event example
    execute export factory feature field file filter folder format frame function gateway global graph group handler header height history image
    import index input instance interface internal invoice item journal kernel keyboard label language layout length library limit list local
    location manager master maximum member memory message method minimum model module monitor month network number object offset operation option
    order output package page parameter parent password path pattern payment person picture platform player plugin point policy position price
    process product profile project property protocol provider public query queue random range record region release remote report request resource
    response result review root sample schedule schema screen search section security segment select sequence server service session setting shadow
    signature simple size source stage standard start state status storage stream string structure summary support switch system table target task
    template thread time title token total transaction transfer type update upload user utility validate value vector version video view visible
    warning website week width window worker wrapper year zone
    arbeit bereich beispiel bundes daten einheit entwicklung freiheit gesellschaft gruppe haupt keit kranken leistung lich rechnung schaft schule
    sicherheit stadt straße ung verfahren versicherung verwaltung wirtschaft wohnung zeit zentrum
    ancien bibliotheque connaissance developpement entreprise environnement gouvernement journee lumiere mairie nouvelle ouverture quelque travail
    ayuntamiento biblioteca ciudad conocimiento desarrollo empresa gobierno informacion mejor noticias nuevo pueblo trabajo universidad
""".replace("ß", "ss").split()
LEAST_RATIO = 10.0


def format_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the secrets with a known format, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    for kind, pattern in ((1, ACCESS), (2, HEX)):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text)]
    return sorted(found)


def free_identifiers(text: str, spans: list[tuple[int, int, int]]) -> Iterator[re.Match]:
    """Long identifiers that touch none of the spans, which are in order of their start.

    Links, UUIDs and encoded prose are left out.
    """
    i, furthest = 0, 0
    if "://" in text:
        spans = sorted([*spans, *((m.start(), -1, m.end()) for m in LINK.finditer(text))])
    for m in IDENTIFIER.finditer(text):
        while i < len(spans) and spans[i][0] < m.end():
            i, furthest = i + 1, max(furthest, spans[i][2])
        if furthest <= m.start() and not UUID.fullmatch(m[0]) and not encoded_prose(m[0]):
            yield m


def encoded_prose(value: str) -> bool:
    """Whether a string is readable text in base64; random bytes hardly ever are."""
    try:
        data = b64decode(value.rstrip("=")[:len(value.rstrip("=")) // 4 * 4], b"-_" if "-" in value or "_" in value else None, validate=True)
    except ValueError:
        return False
    try:  # a character may be cut off at the end
        text = codecs.getincrementaldecoder("utf-8")().decode(data)
    except UnicodeDecodeError:
        return False
    return " " in text and text.replace("\n", " ").isprintable()


def steps(value: str) -> np.ndarray:
    """The character pairs of a value as numbers, its start included; 0 stands for start and for other characters."""
    codes = CODES[np.minimum(np.frombuffer(value.encode("ascii", "replace"), np.uint8), 127)]
    return np.append(0, codes[:-1]) * (len(ALPHABET) + 1) + codes


def known_samples(each: int = 600) -> Iterator[tuple[str, int]]:
    """Labelled strings that don't depend on any corpus: ``each`` of every kind, the same ones in each call.

    Random ones (1) have 20 to 64 characters of each of the key alphabets. Identifiers (0) are words joined in
    the usual ways (snake_case, kebab-case, CONSTANT, camelCase, PascalCase, paths, compound words), some with a
    number, names of devices and packages, then long numbers and rulers of one repeated sign.
    """
    rng = random.Random(0)
    for alphabet in KEY_ALPHABETS:
        yield from (("".join(rng.choices(alphabet, k=rng.randint(20, 64))), 1) for _ in range(each))
    joined = ("_".join, "-".join, lambda w: "_".join(w).upper(), lambda w: w[0] + "".join(map(str.title, w[1:])), lambda w: "".join(map(str.title, w)), "/".join, "".join)
    for join in joined:
        for _ in range(each):
            number = rng.choice(["", "", str(rng.randint(0, 9)), str(rng.randint(10, 99_999))])
            yield join([*rng.choices(WORDS, k=rng.randint(3, 6)), *[number] * bool(number)]), 0
    for _ in range(2 * each):
        parts = [rng.choice(["", rng.choice("abcdefgrstvwx")]) + rng.choice(WORDS)[:rng.randint(2, 5)] + str(rng.choice(["", rng.randint(0, 9), rng.randint(100, 9999)])) + rng.choice(["", "", "au", "x", "mon"]) for _ in range(rng.randint(3, 5))]
        yield rng.choice("--_").join(parts), 0
    yield from (("".join(rng.choices(string.digits, k=rng.randint(20, 30))), 0) for _ in range(each))
    yield from ((sign * 40, 0) for sign in "=-_+/" for _ in range(each // 20))


def labelled_samples(texts: list[str]) -> list[tuple[str, int]]:
    """Values of known secrets (1), and long identifiers that touch none (0).

    Strings that the known samples show to be random are no identifiers, though no keyword names them; they are
    left out.
    """
    out = []
    for text in texts:
        spans = format_spans(text)
        out += [(text[a:b].split("=")[-1].split(":")[-1].strip(" \"'"), 1) for a, _, b in spans]
        out += [(m[0], 0) for m in free_identifiers(text, spans) if known_ratio()[steps(m[0])].sum() < LEAST_RATIO]
    return out


def _sampled(batches):
    for batch in text_slices(batches):
        values, labels = zip(*(labelled_samples(batch.column(0).to_pylist()) or [("", 0)]))
        yield pa.record_batch([pa.array(values, pa.string()), pa.array(labels, pa.int32())], ["value", "label"])


def samples_from(docs: DataFrame, rows: int = 20_000) -> DataFrame:
    """(value, label) samples from about ``rows`` documents.

    A hash of the row chooses them, so the choice is the same however the table is cut into files.
    """
    share = min(1.0, rows / max(1, docs.count()))
    chosen = docs.select(text_of(docs).alias("text"), F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)).alias("place")).where(F.col("place") < share * (1 << 30))
    return map_batches(chosen.select("text"), _sampled, "value string, label int")


def steps_counted(samples: Iterable[tuple[str | None, int]]) -> Counter:
    """How often each (label, character step) occurs."""
    return Counter((label, step) for value, label in samples for step in steps(value or "").tolist())


def _batches_counted(batches):
    for batch in batches:
        counts = steps_counted(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        yield pa.record_batch([pa.array([k[0] for k in counts], pa.int32()), pa.array([k[1] for k in counts], pa.int32()),
                               pa.array(list(counts.values()), pa.int64())], ["label", "step", "n"])


def count_table(counts: Iterable[tuple[int, int, int]]) -> np.ndarray:
    """(label, step, n) as an array by label, character and next character."""
    width = len(ALPHABET) + 1
    table = np.zeros((2, width, width))
    for label, step, n in counts:
        table[label, step // width, step % width] += n
    return table


def sample_counts(samples: DataFrame) -> np.ndarray:
    """The character steps of (value, label) samples; their table has a fixed size."""
    return count_table(map_batches(samples.select("value", "label"), _batches_counted, "label int, step int, n long").groupBy("label", "step").agg(F.sum("n").alias("n")).collect())


def markov_ratio(counts: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each character step, random strings (label 1) against identifiers (label 0).

    Both models are first-order Markov chains; rare steps lean on how frequent the next character is in its
    class. Without samples of a class its steps are all equally likely.
    """
    single = counts.sum(axis=1, keepdims=True) + 0.5
    counts = counts + 5 * single / single.sum(axis=2, keepdims=True)
    chains = np.log(counts / counts.sum(axis=2, keepdims=True))
    return (chains[1] - chains[0]).ravel()


@cache
def known_counts() -> np.ndarray:
    return count_table((*key, n) for key, n in steps_counted(known_samples()).items())


@cache
def known_ratio() -> np.ndarray:
    return markov_ratio(known_counts())


def ratio_for(docs: DataFrame) -> np.ndarray:
    """The ratio learned from the known samples and those of ``docs``.

    In each class the known samples weigh as much as those of the documents at least, so a corpus whose secrets
    are all of one kind, such as hex digests, doesn't hide the others.
    """
    found, known = sample_counts(samples_from(docs)), known_counts()
    return markov_ratio(found + known * np.maximum(1, found.sum(axis=(1, 2), keepdims=True) / known.sum(axis=(1, 2), keepdims=True)))


def _scanned(ratio, least, batches):
    table = ratio.value
    for batch in text_slices(batches):
        rows = []
        for text in batch.column(1).to_pylist():
            spans = format_spans(text)
            added = [(m.start(), 3, m.end()) for m in free_identifiers(text, spans) if table[steps(m[0])].sum() >= least]
            rows.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(spans + added)])
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        yield pa.record_batch([batch.column(0), pa.array(rows, kind), *batch.columns[1:]], ["doc_id", "spans", *batch.schema.names[1:]])


def find_secrets(docs: DataFrame, samples: DataFrame | None = None, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Return (doc_id, spans) for every row of ``docs`` (doc_id, text).

    A span has its kind and code point offsets. Besides the known formats it covers strings of 20 and more
    characters whose log-likelihood ratio between random strings and ordinary identifiers reaches
    ``least_ratio``, unless they touch a known format. The two Markov models are trained on ``samples``
    (value, label), by default on known keys and identifiers and on those of the documents. Null texts have no spans; repeated rows come back
    repeated.
    """
    return _scanned_rows(docs, docs.select("doc_id", text_of(docs).alias("text")), samples, least_ratio).select("doc_id", "spans")


def _scanned_rows(docs: DataFrame, rows: DataFrame, samples: DataFrame | None, least_ratio: float) -> DataFrame:
    """``rows`` (doc_id, text and further columns) with their spans; by default the models learn from known samples and ``docs``."""
    ratio = docs.sparkSession.sparkContext.broadcast(ratio_for(docs) if samples is None else markov_ratio(sample_counts(samples)))
    first, *rest = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema]
    return map_batches(rows, partial(_scanned, ratio, least_ratio), ", ".join([first, f"spans {SPAN}", *rest]))


def redacted(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every found secret replaced by ``mark``; all other text and columns stay.

    Overlapping spans become one mark. ``n_chars``, where there is such a column, follows the new text. A null
    text becomes empty.
    """
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    found = _scanned_rows(docs, docs.select("doc_id", text_of(docs).alias("text"), F.struct(F.lit(0), *[F.col(f"`{c}`") for c in rest]).alias("rest")), None, LEAST_RATIO)
    # Pieces between the spans: from the furthest end so far to the next start.
    pieces = F.aggregate(
        "spans", F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda acc, s: F.struct(
            F.when(s["start"] >= acc["at"], F.concat(acc["out"], F.substring("text", acc["at"] + 1, s["start"] - acc["at"]), F.lit(mark)))
            .otherwise(acc["out"]).alias("out"), F.greatest(acc["at"], s["end"]).alias("at")),
        lambda acc: F.concat(acc["out"], F.substring("text", acc["at"] + 1, F.length("text"))))
    clean = found.withColumn("text", F.when(F.size("spans") > 0, pieces).otherwise(F.col("text")))
    columns = {"doc_id": F.col("doc_id"), "text": F.col("text")} | {c: F.col(f"rest.`{c}`") for c in rest}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return clean.select(*[columns[c].alias(c) for c in docs.columns])
