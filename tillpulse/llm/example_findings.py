"""Labelled findings that the secret scan learns from if no reviewed ones are given.

Everything here is made up: no credential, number or address is or was in use.
Each line says what it shows, and that decides the label, not how the string
looks: a placeholder may stand where passwords do and a digest may look like a
key. ``{hex}``, ``{key}``, ``{digits}``, ``{uuid}`` and ``{words}`` stand for random
strings, ``{human}`` for passwords as people choose them.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SECRETS = [
    'token = "{hex}"', "and the token is: {hex}", 'API_KEY="{key}"', "api_key: {key}", "export SECRET_KEY={key}",
    "aws_secret_access_key = {key}", 'password = "{human}"', "DB_PASSWORD={human}", "pwd: {human}", "<password>{human}</password>",
    "postgres://app:{human}@db.internal/main", "https://deploy:{key}@git.internal/x.git", "Authorization: Bearer {key}",
    'login with AKIA{upper} please', "ghp_{key}", "sk_live_{key}", '{{"user": "kim", "secret": "{key}"}}', "auth_token={hex}",
    "private_key = '{key}'", "my password: {human}",
]
HARMLESS = [
    "commit {hex}", "sha256 {hex}", "md5 checksum: {hex}", "digest = {hex}", "card {digits}", "order {digits} was shipped",
    "he said {digits} and left", "call {digits}.", "request id {uuid}", "uuid = {uuid}", "see {words}-2024", "file {words}_20240812_01.jpg",
    'password = "{words}"', "password: changeme", 'token = "your-token-here"', "SECRET_KEY=$SECRET_KEY", "password=xxxxxxxx",
    "tokens: {small}", "max_tokens = {small}", "password_length: {small}", "https://site.example/{words}-{small}-{words}",
    "invoice no {digits}", "version hash {hex}",
]


def example_texts(per_line: int, seed: int) -> list[tuple[int, str, str, float]]:
    """``(doc_id, path, text, label)``: every line ``per_line`` times with other strings."""
    rng = random.Random(seed)

    def of(letters: str, low: int, high: int) -> str:
        return "".join(rng.choice(letters) for _ in range(rng.randint(low, high)))

    small, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    plain = "summer winter dragon monkey coffee garden release notes report market station number".split()
    rows = []
    for label, lines in ((1.0, SECRETS), (0.0, HARMLESS)):
        for line in lines:
            for _ in range(per_line):
                word = rng.choice(plain)
                text = line.format(
                    hex=of("0123456789abcdef", 32, 64), key=of(small + small.upper() + digits, 20, 44), digits=of(digits, 16, 19),
                    upper=of(small.upper() + digits, 16, 16), small=of(digits, 1, 4), words="-".join(rng.sample(plain, 3)),
                    uuid="-".join(of("0123456789abcdef", n, n) for n in (8, 4, 4, 4, 12)),
                    human=rng.choice([word.title() + of(digits, 2, 4) + rng.choice("!?#$"), of(small + digits + "!#$%&*", 8, 16)]))
                rows.append((len(rows), rng.choice(["", "src/app.py", "deploy/prod.yaml", "docs/readme.md", "tests/test_app.py"]),
                             f"{' '.join(rng.sample(plain, 4))} {text} {' '.join(rng.sample(plain, 3))}", label))
    return rows


def example_findings(spark: SparkSession, per_line: int = 40, seed: int = 1) -> DataFrame:
    """The made-up texts with their labels: ``doc_id``, ``path``, ``text`` and ``label``."""
    return spark.createDataFrame(example_texts(per_line, seed), "doc_id long, path string, text string, label double")
