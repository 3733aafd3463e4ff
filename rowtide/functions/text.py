"""Text normalisation for comparing email addresses."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_ascii(text: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def normalize_email(email: Column | str) -> Column:
    """Return the canonical form of an email for comparison, or null if it is blank."""
    return F.nullif(normalize_ascii(email), F.lit(""))


def email_domain(email: Column) -> Column:
    """Return the normalised domain after the last ``@``, or null if there is no ``@``."""
    return F.when(
        email.contains("@"), normalize_ascii(F.substring_index(email, "@", -1))
    )
