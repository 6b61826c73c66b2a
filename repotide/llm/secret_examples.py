"""Synthetic labelled findings to bootstrap the scanner until a team has its own reviewed findings.

They are generated from common secret formats and common false positives. Every value is random,
and none is a real credential.
"""

import json
import random
import string
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotide.llm.secret_candidates import CONTEXT_CHARS, DICTIONARY

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_SECRET_NAMES = (
    "password",
    "db_passwd",
    "token",
    "api_key",
    "client_secret",
    "auth",
    "secret_key",
)
_DIGEST_NAMES = (
    "commit",
    "sha256",
    "md5",
    "checksum",
    "etag",
    "request_id",
    "uuid",
    "public_key",
)
_ASSIGNMENTS = ("=", " = ", ' = "', ": ", '": "', "='")
_GENERIC_PATHS = (
    "",
    "",
    "crawl",
    "src/client.py",
    "notes.txt",
    "config/app.yaml",
    "docs/setup.md",
)


def generate_synthetic_findings(spark: SparkSession, count: int = 3000) -> DataFrame:
    """Generate `count` deterministic synthetic findings matching `FINDINGS_SCHEMA`."""
    generator = _FindingGenerator()
    findings = [generator.finding(is_secret=i % 5 < 2) for i in range(count)]
    parsed = F.from_json(
        F.lit(json.dumps(findings)), f"array<struct<{FINDINGS_SCHEMA}>>"
    )
    return spark.range(0, 1, 1, 1).select(F.inline(parsed))


class _FindingGenerator:
    def __init__(self) -> None:
        self._random = random.Random(0)

    def finding(self, is_secret: bool) -> dict:
        prefix, value = self._secret() if is_secret else self._lookalike()
        likely_paths = (
            (".env", "settings.ini") if is_secret else ("tests/data.py", "yarn.lock")
        )
        return {
            "value": value,
            "before": f"{self._prose()} {prefix}"[-CONTEXT_CHARS:],
            "after": f" {self._prose()}"[:CONTEXT_CHARS],
            "path": self._pick(*_GENERIC_PATHS, *likely_paths),
            "is_secret": is_secret,
        }

    def _secret(self) -> tuple[str, str]:
        structured_secret = self._pick(
            "AKIA" + self._drawn(string.ascii_uppercase + "234567", 16),
            "ASIA" + self._drawn(string.ascii_uppercase, 16),
            self._pick("ghp_", "glpat-", "sk_live_", "AIza")
            + self._drawn(_ALPHANUMERIC, 20, 40),
            f"xoxb-{self._drawn(string.digits, 12)}-{self._drawn(_ALPHANUMERIC, 24)}",
            f"-----BEGIN PRIVATE KEY-----\n{self._drawn(_ALPHANUMERIC + '+/', 64, 200)}",
        )
        generic_secret = self._pick(
            self._drawn(_HEX, 12, 64),
            self._drawn(_HEX, 12, 64).upper(),
            self._drawn(_ALPHANUMERIC + "+/", 20, 60),
            self._drawn(_ALPHANUMERIC + "!#*_", 8, 20),
            self._word().title()
            + self._drawn(string.digits, 2, 4)
            + self._pick("", "!"),
        )
        assignment = self._assigned(*_SECRET_NAMES)
        return self._pick(
            ("", structured_secret),
            (
                self._pick(
                    assignment, self._assigned("aws_access_key_id", self._word())
                ),
                structured_secret,
            ),
            (assignment, generic_secret),
            (assignment, generic_secret),
            (self._pick("Authorization: Bearer ", "postgres://app:"), generic_secret),
        )

    def _lookalike(self) -> tuple[str, str]:
        digest = self._pick(
            self._drawn(_HEX, self._pick(16, 32, 40, 64)),
            str(uuid.UUID(int=self._random.getrandbits(128))),
            self._drawn(string.digits, 16, 20),
        )
        words = self._random.sample(DICTIONARY, self._random.randint(2, 5))
        identifier = self._pick(
            *(separator.join(words) for separator in "_-/."),
            "_".join(words).upper(),
            "".join(map(str.title, words)) + self._pick("", "2", "64"),
        )
        placeholder = self._pick(
            "changeme",
            f"your_{words[0]}_here",
            f"${{{words[0].upper()}}}",
            f"<{words[0]}-{words[1]}>",
            self._drawn(self._pick("x", "X", "*"), 8, 32),
            "AKIA" + self._drawn(string.ascii_uppercase + "234567", 9) + "EXAMPLE",
            "[REDACTED]",
        )
        long_word = "".join(self._word() for _ in range(4))
        generic_prefix = self._pick("", "", self._assigned(self._word()))
        return self._pick(
            (self._pick("", "commit ", self._assigned(*_DIGEST_NAMES)), digest),
            (generic_prefix, digest),
            (self._pick(generic_prefix, self._assigned(*_SECRET_NAMES)), identifier),
            (self._assigned(*_SECRET_NAMES), placeholder),
            (
                generic_prefix,
                self._pick(long_word.upper(), long_word, self._word(), words[0]),
            ),
            (self._assigned(*_DIGEST_NAMES), self._drawn(_ALPHANUMERIC + "+/", 20, 90)),
        )

    def _pick(self, *options):
        return self._random.choice(options)

    def _drawn(self, alphabet: str, min_length: int, max_length: int = 0) -> str:
        length = self._random.randint(min_length, max_length or min_length)
        return "".join(self._random.choices(alphabet, k=length))

    def _assigned(self, *names: str) -> str:
        name = self._pick(*names)
        return self._pick(name, name.upper()) + self._pick(*_ASSIGNMENTS)

    def _word(self) -> str:
        syllables = range(self._random.randint(1, 3))
        return "".join(
            self._drawn("bcdghlmnrst", 1, 3) + self._drawn("aeiou", 1)
            for _ in syllables
        )

    def _prose(self) -> str:
        words = range(self._random.randint(0, 6))
        return " ".join(
            self._pick(self._word(), self._pick(*DICTIONARY)) for _ in words
        )
