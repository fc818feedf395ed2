"""Column helpers shared by the operators; all built from JVM-side Spark functions."""

from orderlens.functions.columns import (
    EMAIL_PATTERN,
    blank,
    clean_email,
    full_name,
    money,
    not_blank,
    round_money,
    utrim,
)
