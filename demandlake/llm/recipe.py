"""Training corpus configuration shared by the named queries and the pipeline."""

from __future__ import annotations

from pyspark.sql.functions import col

from demandlake.llm.mixing import MixtureLevel
from demandlake.llm.support.expressions import map_lookup

# End-of-document token ids for packed sequences and the token store.
SEQUENCE_END_ID = 2
STORE_END_ID = 1

# Documents have no domain column, so it is derived from the source. Unlisted sources map to "web".
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "forums": ("src8", "src9", "src10", "src11"),
}
DOMAIN_WEIGHTS = {"web": 0.45, "books": 0.2, "news": 0.2, "forums": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.02


def build_mixture_levels() -> list[MixtureLevel]:
    """Build levels with fixed domain and language weights, and sources weighted by sqrt(size)."""
    source_to_domain = {
        source: domain
        for domain, sources in DOMAIN_SOURCES.items()
        for source in sources
    }
    return [
        MixtureLevel(
            map_lookup(col("source"), source_to_domain, "web"), DOMAIN_WEIGHTS
        ),
        MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel("source", size_power=0.5),
    ]
