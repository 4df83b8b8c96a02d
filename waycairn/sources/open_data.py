"""HTTP client that calls the public open-data APIs from executors, with timeouts and rate limiting."""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http.client import HTTPException

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, format_string, lit, when

from waycairn.functions.numbers import format_plain_decimal
from waycairn.operators.curation import ARTICLES, OBSERVATIONS, OCCURRENCES
from waycairn.operators.extracts import REFRESH_LIMITS, SearchLimits
from waycairn.schemas import CALL_FAILED

# Search endpoint and request timeout (in seconds) for each source.
ENDPOINTS = {
    ARTICLES: "https://en.wikipedia.org/w/api.php",
    OBSERVATIONS: "https://api.inaturalist.org/v1/observations",
    OCCURRENCES: "https://api.gbif.org/v1/occurrence/search",
}
TIMEOUTS_S = {ARTICLES: 30, OBSERVATIONS: 20, OCCURRENCES: 30}


def build_request_url(limits: SearchLimits = REFRESH_LIMITS) -> Column:
    """Build the request URL from a row's ``source``, ``lat`` and ``lon`` columns."""
    lat = format_plain_decimal(col("lat"))
    lon = format_plain_decimal(col("lon"))

    def format_range(axis: str) -> Column:
        return concat_ws(
            ",",
            *(
                format_plain_decimal(col(axis) + sign * limits.occurrence_deg)
                for sign in (-1, 1)
            ),
        )

    # Query parameter names are defined by each API.
    query_params = {
        ARTICLES: {
            "action": "query",
            "list": "geosearch",
            "gscoord": concat_ws("%7C", lat, lon),
            "gsradius": round(limits.article_km * 1000),
            "gslimit": limits.articles,
            "format": "json",
        },
        OBSERVATIONS: {
            "lat": lat,
            "lng": lon,
            "radius": limits.observation_km,
            "quality_grade": "research",
            "per_page": limits.observations,
        },
        OCCURRENCES: {
            "decimalLatitude": format_range("lat"),
            "decimalLongitude": format_range("lon"),
            "limit": limits.occurrences,
            "hasCoordinate": "true",
            "basisOfRecord": "HUMAN_OBSERVATION",
        },
    }

    def build_source_url(source: str) -> Column:
        template = (
            ENDPOINTS[source]
            + "?"
            + "&".join(f"{name}=%s" for name in query_params[source])
        )
        return when(
            col("source") == source,
            format_string(template, *map(lit, query_params[source].values())),
        )

    return coalesce(*map(build_source_url, ENDPOINTS))


def http_get(url: str, user_agent: str, timeout_s: float) -> tuple[int, str]:
    """Send a GET request and return the status code and body, including for HTTP error responses."""
    request = urllib.request.Request(url, headers={"User-Agent": user_agent})
    try:
        response = urllib.request.urlopen(request, timeout=timeout_s)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode("utf-8", "replace")


@dataclass(frozen=True)
class OpenDataClient:
    """Fetches API responses over HTTP. ``user_agent`` must identify the caller to the services.

    At most ``connections`` requests run concurrently across the cluster, and each is followed by a pause.
    This is slow by design; use bulk extracts instead for a large number of places.
    """

    user_agent: str
    extent: SearchLimits = REFRESH_LIMITS
    connections: int = 3
    pause_s: float = 1.0
    get: Callable[[str, str, float], tuple[int, str]] = http_get

    def __call__(self, requests: DataFrame) -> DataFrame:
        """Add ``status`` and ``payload`` columns. Failed requests are kept, with the error as the payload."""
        schema = f"{requests.schema.toDDL()}, status int, payload string"
        requests_with_url = requests.withColumn(
            "url", build_request_url(self.extent)
        ).repartition(self.connections)
        return requests_with_url.mapInPandas(self._answer_batches, schema)

    def _answer_batches(
        self, batches: Iterator[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            status, payload = zip(*map(self._answer, batch["url"], batch["source"]))
            yield batch.drop(columns="url").assign(status=status, payload=payload)

    def _answer(self, url: str, source: str) -> tuple[int, str]:
        try:
            return self.get(url, self.user_agent, TIMEOUTS_S[source])
        except (OSError, HTTPException) as error:
            return CALL_FAILED, str(error)
        finally:
            time.sleep(self.pause_s)
