"""Secret detection rules. Token patterns follow the formats published by their providers."""

import hashlib
import json
from dataclasses import astuple, dataclass


@dataclass(frozen=True)
class SecretRule:
    """A Java regular expression whose leftmost, non-overlapping matches are reported as findings.

    A match is dropped if capture group `value_group` has fewer than `min_chars` characters. Texts
    are prefiltered on `markers`, so every possible match must contain at least one marker.
    """

    kind: str
    pattern: str
    markers: tuple[str, ...] = ("",)
    value_group: int = 0
    min_chars: int = 1

    @property
    def version(self) -> int:
        """A 64-bit digest of the rule. Any edit changes it, triggering a rescan with that rule."""
        digest = hashlib.sha256(json.dumps(astuple(self)).encode()).digest()
        return int.from_bytes(digest[:8], signed=True)


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        markers=(":", "="),
        value_group=2,
        min_chars=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", ("AKIA",)),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

_PEM_LABEL_PATTERN = r"[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"

PROVIDER_RULES = (
    SecretRule(
        "private_key",
        rf"-----BEGIN{_PEM_LABEL_PATTERN}[A-Za-z0-9+/=\s\\]*+-----END{_PEM_LABEL_PATTERN}",
        ("-----",),
    ),
    SecretRule("aws_session", r"\bASIA[A-Z0-9]{16}\b", ("ASIA",)),
    SecretRule("azure_storage", r"AccountKey=[A-Za-z0-9+/]{86}==", ("AccountKey=",)),
    SecretRule("google_api", r"AIza[\w-]{35}", ("AIza",)),
    SecretRule(
        "github", r"\bgh[pousr]_\w{36,}", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_")
    ),
    SecretRule("github_fine_grained", r"\bgithub_pat_\w{60,}", ("github_pat_",)),
    SecretRule("gitlab", r"glpat-[\w-]{20,}", ("glpat-",)),
    SecretRule("slack", r"xox[abeprs]-[A-Za-z0-9-]{10,}", ("xox",)),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}", ("k_live_",)),
    SecretRule("sendgrid", r"SG\.[\w-]{22}\.[\w-]{43}", ("SG.",)),
    SecretRule("npm", r"\bnpm_[A-Za-z0-9]{36}", ("npm_",)),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", (".eyJ",)),
    SecretRule("bearer", r"Bearer [\w.~+/-]{20,}=*", ("Bearer ",)),
    SecretRule("url_login", r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)", ("://",)),
)

DEFAULT_RULES = GENERIC_RULES + PROVIDER_RULES
