"""Bootstrap training labels for the secret scanner from an unlabelled corpus.

Corpus candidates are labelled heuristically: rule matches are positives, and plain words or numbers
are negatives. To train the model on cases the rules miss, random keys and harmless decoys are injected
into corpus text. All injected values are synthetic; none is a real credential.
"""

from __future__ import annotations

import re
import string
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import batched
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from claimloom.llm.batches import as_list, iter_text_blocks
from claimloom.llm.frames import hash_sample, repartition_if_small, sanitize_text
from claimloom.llm.secret_rules import (
    CONTEXT_CHARS,
    find_candidate_spans,
    get_span_context,
    rule_spans,
)
from claimloom.storage.scratch import materialize

FINDINGS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("family", "before", "candidate", "after"), pa.string()),
        "is_secret": pa.bool_(),
    }
)
N_EXAMPLES = 6_000
N_HOST_DOCUMENTS = 1_000

# Publicly documented API key prefixes, and typical variable names for secrets and non-secret settings.
KEY_PREFIXES = (
    "",
    "",
    "",
    "",
    "ghp_",
    "github_pat_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "AIza",
    "eyJ",
    "ASIA",
)
SECRET_NAMES = (
    "pwd",
    "pass",
    "passphrase",
    "password",
    "auth",
    "credential",
    "private_key",
    "access_key",
    "secret",
)
NON_SECRET_NAMES = (
    "name",
    "title",
    "path",
    "host",
    "user",
    "version",
    "license",
    "date",
    "status",
    "type",
    "note",
    "see",
)

_FINDINGS_PER_BATCH = 4096
_ALPHANUMERIC = string.ascii_letters + string.digits
_KEY_ALPHABETS = (
    _ALPHANUMERIC,
    _ALPHANUMERIC + "+/",
    _ALPHANUMERIC + "-_",
    string.ascii_uppercase + string.digits,
)
_BENIGN_PATTERN = re.compile(
    r"(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)(?:[^A-Za-z0-9]++|\Z))++"
)
_WORD_PATTERN = re.compile(r"[A-Za-z]{3,12}")


def bootstrap_findings(
    docs: DataFrame,
    n_examples: int = N_EXAMPLES,
    n_hosts: int = N_HOST_DOCUMENTS,
    *,
    text: str = "text",
) -> DataFrame:
    """Return heuristically labelled findings from all texts, plus findings from ``n_examples`` synthetic snippets.

    Columns: ``family``, ``before``, ``candidate``, ``after``, ``is_secret`` and ``trainable``. Snippets are injected
    into at most ``n_hosts`` distinct host texts, sampled by hash. Only findings from those texts are ``trainable``,
    so that a large corpus does not crowd the synthetic examples out of the training set.
    """
    texts = docs.select(sanitize_text(text).alias("text")).withColumn(
        "seed", xxhash64("text")
    )
    distinct_hashes = materialize(texts.select("seed").distinct(), "text-hashes")
    host_seeds = hash_sample(distinct_hashes, n_hosts, "seed")
    snippets_per_host = -(-n_examples // max(min(distinct_hashes.count(), n_hosts), 1))

    def label_host(host_text: str, seed: int) -> Iterator[tuple]:
        yield from _label_obvious_candidates(host_text)
        yield from _label_synthetic_candidates(
            host_text, Random(seed), snippets_per_host
        )

    hosts = texts.join(broadcast(host_seeds), "seed").distinct().select("text", "seed")
    non_hosts = (
        repartition_if_small(texts)
        .join(broadcast(host_seeds), "seed", "left_anti")
        .select("text")
    )
    return _extract_findings(hosts, label_host, trainable=True).union(
        _extract_findings(non_hosts, _label_obvious_candidates, trainable=False)
    )


def _extract_findings(
    texts: DataFrame, label_fn: Callable[..., Iterator[tuple]], *, trainable: bool
) -> DataFrame:
    """Call ``label_fn`` with the column values of each row and return the findings it yields."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            findings = (
                finding
                for row in zip(*map(as_list, block.columns))
                for finding in label_fn(*row)
            )
            for chunk in batched(findings, _FINDINGS_PER_BATCH):
                yield pa.record_batch(
                    list(map(list, zip(*chunk))), schema=FINDINGS_SCHEMA
                )

    return texts.mapInArrow(
        label_partition, from_arrow_schema(FINDINGS_SCHEMA)
    ).withColumn("trainable", lit(trainable))


def _label_obvious_candidates(text: str) -> Iterator[tuple]:
    secret_starts = {span.start for span in rule_spans(text)}
    for span in find_candidate_spans(text):
        if span.start in secret_starts or _BENIGN_PATTERN.fullmatch(
            text, span.start, span.end
        ):
            yield span.kind, *get_span_context(text, span), span.start in secret_starts


def _label_synthetic_candidates(
    text: str, random: Random, n_snippets: int
) -> Iterator[tuple]:
    """Inject synthetic snippets between words of the text and label the candidates that overlap their values."""
    words = _WORD_PATTERN.findall(text) or NON_SECRET_NAMES
    for _ in range(n_snippets):
        is_secret = random.random() < 0.4
        prefix, value, suffix = (
            _generate_secret_snippet if is_secret else _generate_decoy_snippet
        )(random, words)
        insert_at = text.find(" ", random.randrange(len(text) + 1)) + 1
        before = text[max(0, insert_at - CONTEXT_CHARS) : insert_at] + prefix
        snippet = (
            before
            + value
            + suffix
            + random.choice(" \n")
            + text[insert_at : insert_at + CONTEXT_CHARS]
        )
        for span in find_candidate_spans(snippet):
            if span.start < len(before) + len(value) and span.end > len(before):
                yield span.kind, *get_span_context(snippet, span), is_secret


def _generate_secret_snippet(
    random: Random, words: Sequence[str]
) -> tuple[str, str, str]:
    key = random.choice(KEY_PREFIXES) + _random_string(
        random, random.choice(_KEY_ALPHABETS), 20, 64
    )
    password = random.choice(
        (
            _random_string(random, _ALPHANUMERIC + "!#$%&*", 10, 20),
            random.choice(words).title()
            + _random_string(random, string.digits + "!#$", 3, 6)
            + random.choice(words),
            _random_string(
                random, random.choice(("0123456789abcdef", "0123456789ABCDEF")), 16, 64
            ),
            key,
        )
    )
    return random.choice(
        (
            ("", key, ""),
            (
                random.choice(
                    ("", '"', "\n", "Bearer ", "Authorization: Bearer ", "?key=")
                ),
                key,
                "",
            ),
            _format_assignment(random, random.choice(SECRET_NAMES), password),
            _format_assignment(
                random,
                f"{random.choice(words)}_{random.choice(SECRET_NAMES)}",
                password,
            ),
            (
                f"{random.choice(('https', 'postgres', 'redis'))}://{random.choice(words)}:",
                password,
                "@host.example",
            ),
        )
    )


def _generate_decoy_snippet(
    random: Random, words: Sequence[str]
) -> tuple[str, str, str]:
    terms = [
        random.choice(random.choice((words, words, NON_SECRET_NAMES)))
        for _ in range(random.randint(2, 5))
    ]
    numbers = [
        _random_string(random, string.digits, 1, 4) for _ in range(random.randint(2, 5))
    ]
    if random.random() < 0.1:
        prefix = random.choice(
            ("commit ", "sha256: ", "checksum=", "md5 ", "revision: ")
        )
        return prefix, _random_string(random, "0123456789abcdef", 16, 64), ""
    value = random.choice(
        (
            random.choice((str.lower, str.upper, str.title))(
                random.choice("/-_.").join(terms)
            ),
            random.choice((str.lower, str.upper, str.title))("".join(terms)),
            terms[0].lower() + "".join(map(str.title, terms[1:])),
            terms[0]
            + random.choice(("", ".", "!!", random.choice(string.punctuation) * 3)),
            random.choice(("", "-", ".", "/")).join(numbers),
            _random_string(random, string.digits, 16, 20),
            f"{random.choice((str.upper, str.title))(terms[0])}-{numbers[0]}.{numbers[1]}",
            f"https://{terms[0]}.example/{'/'.join(terms)}-{numbers[0]}".lower(),
            f"{terms[0]}.{numbers[0]}@{terms[1]}.example".lower(),
            str(uuid.UUID(int=random.getrandbits(128))),
            random.choice("-_x*0") * random.randint(8, 48),
        )
    )
    return random.choice(
        (
            ("", value, ""),
            _format_assignment(
                random, random.choice((*NON_SECRET_NAMES, *terms)), value
            ),
        )
    )


def _format_assignment(random: Random, name: str, value: str) -> tuple[str, str, str]:
    quote = random.choice(("", "", '"', "'"))
    case_fn = random.choice((str.lower, str.lower, str.upper, str.title))
    return (
        case_fn(name) + random.choice(("=", " = ", ": ", '": ')) + quote,
        value,
        quote,
    )


def _random_string(
    random: Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(random.choices(alphabet, k=random.randint(min_length, max_length)))
