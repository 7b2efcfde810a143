"""Generate synthetic findings to bootstrap the secret classifier when no labelled data exists.

All values are fake: they are randomly generated in the format of a credential or a common false
positive. Each is inserted into a line of code and surrounded by text sampled from the corpus.
"""

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8, substring

from reelrank.llm.bounded import take_smallest, hash_to_uniform
from reelrank.llm.secret_candidates import CHARACTERS_AFTER, CHARACTERS_BEFORE
from reelrank.workspace import summary_frame

# In a template, <alphabet:n> expands to n random characters and <word> to a random word.
_ALPHABETS = {
    "alnum": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "urlsafe": string.ascii_letters + string.digits + "-_",
    "upper": string.ascii_uppercase + string.digits,
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "digit": string.digits,
    "typed": string.ascii_letters + string.digits + "!#%&*?^",
}
_WORDS = (
    "user account service config default client server request handler value index report "
    "image data model cache backup session manager build release settings output stream"
).split()

# Always secret, regardless of context.
_CREDENTIAL_TEMPLATES = (
    "ghp_<alnum:36>",
    "github_pat_<alnum:22>_<alnum:40>",
    "glpat-<urlsafe:20>",
    "xoxb-<digit:12>-<digit:12>-<alnum:24>",
    "sk_live_<alnum:24>",
    "sk-<alnum:48>",
    "AIza<urlsafe:35>",
    "AKIA<upper:16>",
    "npm_<alnum:36>",
    "hf_<alnum:34>",
    "eyJhbGciOi<alnum:26>.eyJ<urlsafe:40>.<urlsafe:43>",
)
# Secret or not depending on context, such as the config key they are assigned to.
_RANDOM_VALUE_TEMPLATES = (
    "<hex:32>",
    "<hex:40>",
    "<HEX:40>",
    "<alnum:24>",
    "<alnum:32>",
    "<base64:40>",
    "<base64:43>=",
    "<base64:64>",
    "<hex:8>-<hex:4>-<hex:4>-<hex:4>-<hex:12>",
)
_PASSWORD_TEMPLATES = (
    "<typed:10>",
    "<typed:16>",
    "<alnum:12>",
    "<Word><digit:4>!",
    "<Word>#<alnum:6>",
)
# Never secret, regardless of context.
_PLACEHOLDER_TEMPLATES = (
    "${<WORD>_<WORD>}",
    "$<WORD>_TOKEN",
    "YOUR_<WORD>_KEY_HERE",
    "your-<word>-key-here",
    "{{<word>_<word>}}",
    "x" * 24,
    "*" * 12,
    "os.environ[",
    "process.env.<WORD>_KEY",
    "self.<word>_<word>",
    "get<Word><Word>()",
)
_IDENTIFIER_TEMPLATES = (
    "<word><Word><Word>V<digit:1><Word>",
    "<word>_<word>_<digit:4>_<word>_v<digit:1>",
    "<word>/<word>/v<digit:1>/<word>-<word>",
    "<WORD>_<WORD>_UTF8_<WORD>",
    "<digit:4>-<digit:2>-<digit:2>T<digit:6>Z-<word>",
    "<word>-x86_64-linux-<word>",
)

_SECRET_CONFIG_KEYS = (
    "secret_key access_key private_key signing_key auth db_pass pwd passphrase credentials "
    "password client_secret token api_key"
).split()
_PUBLIC_CONFIG_KEYS = (
    "commit sha256 md5 checksum etag request_id trace_id uuid revision integrity cache_key "
    "sort_key keyword file"
).split()
_ASSIGNMENT_TEMPLATES = (
    '{name} = "{}"',
    "{name}={}",
    '"{name}": "{}",',
    "{name}: {}",
    "{name} => '{}'",
)
_SECRET_LINE_TEMPLATES = (
    "Authorization: Bearer {}",
    "Authorization: Basic {}",
    "postgres://admin:{}@db.example",
    "https://deploy:{}@git.example",
    "-----BEGIN PRIVATE KEY-----\n{}",
)
_PUBLIC_LINE_TEMPLATES = (
    "{}",
    "({})",
    "https://www.example.com/{}",
    "fixed in {}",
    "order no. {}",
)


def generate_synthetic_findings(
    docs: DataFrame, n_findings: int = 16_000, seed: int = 0
) -> DataFrame:
    """Generate ``n_findings`` rows of (before, value, after, is_secret), about half secrets.

    Document excerpts are used as context so the classifier learns to ignore surrounding prose.
    Half of the excerpts get a random letter substitution so this generalizes to other languages.
    """
    text_prefix = substring(
        make_valid_utf8("text"), 1, CHARACTERS_BEFORE + CHARACTERS_AFTER
    )
    prefixes = docs.select("doc_id", text_prefix.alias("opening"))
    sample = take_smallest(prefixes, hash_to_uniform("doc_id"), n_findings, "opening")
    excerpts = sample.toArrow()["opening"].drop_null().to_pylist()
    rng = random.Random(seed)
    rows = [
        _generate_finding(rng, _sample_excerpt(rng, excerpts))
        for _ in range(n_findings)
    ]
    schema = "before STRING, value STRING, after STRING, is_secret BOOLEAN"
    return summary_frame(docs.sparkSession, rows, schema)


def _sample_excerpt(rng: random.Random, excerpts: list[str]) -> str:
    excerpt = rng.choice(excerpts or [""])
    letters = string.ascii_lowercase
    if rng.random() < 0.5:
        permuted_letters = "".join(rng.sample(letters, len(letters)))
        return excerpt.translate(str.maketrans(letters, permuted_letters))
    return excerpt


def _generate_finding(rng: random.Random, excerpt: str) -> tuple[str, str, str, bool]:
    templates, use_secret_context, is_secret = rng.choice(
        [
            (_CREDENTIAL_TEMPLATES, rng.random() < 0.3, True),
            (_RANDOM_VALUE_TEMPLATES, True, True),
            (_PASSWORD_TEMPLATES, True, True),
            (_RANDOM_VALUE_TEMPLATES, False, False),
            (_PLACEHOLDER_TEMPLATES, True, False),
            (_IDENTIFIER_TEMPLATES, rng.random() < 0.3, False),
        ]
    )
    prefix, suffix = _sample_line_template(rng, use_secret_context).split("{}")
    if rng.random() < 0.85:
        prefix = excerpt[:CHARACTERS_BEFORE] + rng.choice(" \n") + prefix
        suffix = suffix + rng.choice(" \n") + excerpt[CHARACTERS_BEFORE:]
    value = _fill_template(rng, rng.choice(templates))
    return prefix[-CHARACTERS_BEFORE:], value, suffix[:CHARACTERS_AFTER], is_secret


def _sample_line_template(rng: random.Random, use_secret_context: bool) -> str:
    if rng.random() < 0.35:
        return rng.choice(
            _SECRET_LINE_TEMPLATES if use_secret_context else _PUBLIC_LINE_TEMPLATES
        )
    key = rng.choice(_SECRET_CONFIG_KEYS if use_secret_context else _PUBLIC_CONFIG_KEYS)
    return rng.choice(_ASSIGNMENT_TEMPLATES).replace(
        "{name}", rng.choice([key, key.upper()])
    )


def _fill_template(rng: random.Random, template: str) -> str:
    def expand_placeholder(match: re.Match) -> str:
        if match[2]:
            return "".join(rng.choices(_ALPHABETS[match[1]], k=int(match[2])))
        word = rng.choice(_WORDS)
        return {"word": word, "Word": word.title(), "WORD": word.upper()}[match[1]]

    return re.sub(r"<(\w+)(?::(\d+))?>", expand_placeholder, template)
