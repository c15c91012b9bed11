"""Generate training data for the secret tagger by injecting synthetic credentials and hard negatives into ordinary text.

Real secrets are too rare and too sensitive to collect as examples, so all values are randomly generated.
"""

import base64
import string
import uuid
from random import Random

_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"
_URL_SAFE = _ALPHANUMERIC + "-_"
_HEX = string.digits + "abcdef"

# API key formats of widely used services, as (prefix, alphabet, length).
_SERVICE_KEY_FORMATS = (
    ("AKIA", string.ascii_uppercase + "234567", 16),
    ("ASIA", string.ascii_uppercase + "234567", 16),
    ("AIza", _URL_SAFE, 35),
    ("gho_", _ALPHANUMERIC, 36),
    ("ghp_", _ALPHANUMERIC, 36),
    ("ghs_", _ALPHANUMERIC, 36),
    ("glpat-", _URL_SAFE, 20),
    ("hf_", string.ascii_letters, 34),
    ("npm_", _ALPHANUMERIC, 36),
    ("sk-", _ALPHANUMERIC, 48),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("xoxb-", _ALPHANUMERIC + "--", 40),
)
_SECRET_NAMES = "password DB_PASSWORD pwd passphrase secret app_secret token authToken api_key ACCESS_KEY key".split()
_NON_SECRET_NAMES = "request_id uuid base_url user_name file_path version commit sha256 checksum host title size".split()
_ASSIGNMENT_TEMPLATES = (
    "{name}={value}",
    "{name}: {value}",
    '{name} = "{value}"',
    '"{name}": "{value}",',
    "the {name} is {value}",
)
_CREDENTIAL_TEMPLATES = (
    "Authorization: Bearer {value}",
    "Authorization: Basic {value}",
    "db://admin:{value}@db.example.org",
)
_WORDS = "get set user item list page data read file index value main report server green river 2 64 v1 utf8".split()


def _random_string(random: Random, alphabet: str, length: int) -> str:
    return "".join(random.choices(alphabet, k=length))


def _random_key(random: Random) -> str:
    """Generate a secret that is recognizable from its format alone."""
    prefix, alphabet, length = random.choice(_SERVICE_KEY_FORMATS)
    jwt_header = (
        base64.urlsafe_b64encode(b'{"alg":"HS256","kid":"%d"}' % random.randrange(1000))
        .decode()
        .rstrip("=")
    )
    candidates = (
        prefix + _random_string(random, alphabet, length),
        _random_string(
            random,
            random.choice((_ALPHANUMERIC, _BASE64, _URL_SAFE, _HEX)),
            random.randint(24, 72),
        ),
        f"{jwt_header}.eyJ{_random_string(random, _URL_SAFE, random.randint(20, 90))}.{_random_string(random, _URL_SAFE, 43)}",
    )
    return random.choices(candidates, (5, 4, 1))[0]


def _random_password(random: Random) -> str:
    """Generate a secret that is recognizable only from its context."""
    first, second = (
        _random_string(random, _ALPHANUMERIC, random.randint(4, 9)) for _ in range(2)
    )
    word_and_number = f"{random.choice(_WORDS).title()}{random.choice(_WORDS)}{random.randrange(10, 10_000)}"
    lower_case = _random_string(
        random, string.ascii_lowercase + string.digits, random.randint(10, 32)
    )
    return random.choice(
        (
            first + second,
            first + random.choice("!#$%&*") + second,
            word_and_number,
            lower_case,
        )
    )


def _random_hard_negative(random: Random) -> str:
    words = random.choices(_WORDS, k=random.randint(2, 6))
    randrange = random.randrange
    candidates = (
        str(uuid.UUID(int=random.getrandbits(128))),
        _random_string(random, _HEX, random.randint(6, 23)),
        _random_string(random, string.digits, random.randint(1, 22)),
        _random_string(
            random,
            random.choice((string.ascii_lowercase, string.ascii_uppercase)),
            random.randint(8, 45),
        ),
        _random_string(random, string.ascii_uppercase + "-", randrange(1, 5))
        + _random_string(random, string.digits, randrange(2, 21)),
        words[0] + "".join(word.title() for word in words[1:]),
        random.choice("-_/.").join(words),
        "_".join(words).upper(),
        f"https://www.example.org/{'/'.join(words)}?page={randrange(99)}",
        f"{words[0]}.{words[1]}{randrange(99)}@mail{randrange(9)}.example.org",
        f"v{randrange(9)}.{randrange(30)}.{randrange(256)}-rc{randrange(9)}",
        f"{randrange(1990, 2030)}-{randrange(1, 13):02}-{randrange(1, 29):02}T{randrange(24):02}:{randrange(60):02}:00Z",
    )
    return random.choice(candidates)


def _random_snippet(random: Random) -> tuple[str, str, str]:
    """Generate a snippet as ``(prefix, secret, suffix)``. The secret is empty for a negative example."""
    assignment_template = random.choice(_ASSIGNMENT_TEMPLATES)
    name = random.choice(_SECRET_NAMES)
    if random.random() < 0.5:
        negatives = (
            _random_hard_negative(random),
            assignment_template.format(
                name=random.choice(_NON_SECRET_NAMES),
                value=_random_hard_negative(random),
            ),
            f"{name} {random.choice(('is', 'was', 'for', 'of'))} {random.choice(_WORDS)}",
        )
        return random.choices(negatives, (5, 4, 1))[0], "", ""
    key_lines = [
        _random_string(random, _BASE64, length)
        for length in (*[64] * random.randint(1, 4), random.randint(4, 64))
    ]
    positives = (
        ("{value}", _random_key(random)),
        (assignment_template, random.choice((_random_key, _random_password))(random)),
        (
            random.choice(_CREDENTIAL_TEMPLATES),
            random.choice((_random_key, _random_password))(random),
        ),
        (
            "-----BEGIN PRIVATE KEY-----\n{value}\n-----END PRIVATE KEY-----",
            "\n".join(key_lines),
        ),
    )
    template, secret = random.choices(positives, (3, 5, 2, 1))[0]
    prefix, suffix = template.replace("{name}", name).split("{value}")
    return prefix, secret, suffix


def inject_snippets(passage: str, random: Random) -> tuple[str, list[tuple[int, int]]]:
    """Insert up to three snippets into the passage, or replace it with them. Return the text and the secrets' spans."""
    words, separator = passage.split(" "), random.choice(" \n")
    words = words if random.random() < 0.75 else []
    insert_positions = sorted(
        random.randint(0, len(words)) for _ in range(random.randint(0, 3))
    )
    text, spans = "", []
    for start, end in zip([0, *insert_positions], insert_positions):
        prefix, secret, suffix = _random_snippet(random)
        text += " ".join(words[start:end]) + separator + prefix
        if secret:
            spans.append((len(text), len(text) + len(secret)))
        text += secret + suffix + separator
    return text + " ".join(words[max(insert_positions, default=0) :]), spans
