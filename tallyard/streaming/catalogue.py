"""Registry of streaming jobs. Each takes a session, published folder, output and pace settings."""

from tallyard.plans.catalogue import index_by_name
from tallyard.streaming import offences, requests

STREAMS = index_by_name(
    requests.stream_request_service,
    requests.stream_request_activity,
    offences.stream_division_totals,
    offences.stream_quality_monitor,
)
