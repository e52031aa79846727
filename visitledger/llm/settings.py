"""Production settings for corpus preparation."""

from __future__ import annotations

import logging
import os
from pathlib import Path

from pyspark.sql import SparkSession

from visitledger.llm.url_filter import UrlRule

log = logging.getLogger(__name__)

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

# Hostname keywords that indicate gambling, pharmacy spam, adult content or advertising.
UNWANTED_HOST_WORDS = (
    "casino",
    "poker",
    "bets",
    "pills",
    "viagra",
    "adult",
    "porn",
    "xxx",
    "ads",
    "spam",
)

# Weight schedules, assigned to sources round-robin. Their mean weights are 5, 2 and 1: the highest-weighted
# sources dominate early in training, and weight shifts to the lowest-weighted ones later.
SOURCE_SCHEDULES = ((7, 5, 3), (2, 2, 2), (0.5, 0.5, 2.5))
MIX_VOLUME = 1.5
MIX_EPOCHS = 2

# Spark redacts options with "secret" in their name from its logs.
PSEUDONYM_KEY_OPTION = "spark.visitledger.pseudonym.secret"


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's key, falling back to a public trial key that lets anyone recover the original values."""
    key = spark.conf.get(PSEUDONYM_KEY_OPTION, None)
    if not key:
        log.warning(
            "%s is not set: using a public trial key, which protects nothing",
            PSEUDONYM_KEY_OPTION,
        )
    return (key or "public trial key").encode()


def get_default_tokenizer_path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"
