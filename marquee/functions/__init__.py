"""Column expressions that carry the text, NULL and bucketing rules of the reports."""

from marquee.functions.text import (
    email_domain,
    full_name,
    is_simple_email,
    last_domain,
    text_form,
    title_key,
)
from marquee.functions.buckets import length_bucket, month_start

__all__ = [
    "email_domain", "full_name", "is_simple_email", "last_domain", "text_form",
    "title_key", "length_bucket", "month_start",
]
