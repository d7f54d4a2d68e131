"""SQL expressions for UTC dates, independent of the session time zone."""


def utc_day_of_epoch(seconds: str) -> str:
    return f"date_from_unix_date(CAST(floor(floor({seconds}) / 86400) AS INT))"


def utc_day(timestamp: str) -> str:
    return utc_day_of_epoch(f"unix_seconds({timestamp})")
