"""Keyword classifiers and token extraction on post text.

Every rule is a native Spark expression, so classification runs in the JVM next
to the scan instead of shipping text to Python workers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Post-type rule: any of these lower-cased substrings marks a job alert.
JOB_ALERT_KEYWORDS = ["hiring", "job alert", "job_alert"]
JOB_ALERT = "Job Alert"
OTHER = "Other"

# Work-mode rules, tried in this order; the first rule with a matching
# lower-cased substring gives the label.
WORK_MODE_RULES = [
    ("Remote", ["remote"]),
    ("Work From Home", ["work from home"]),
    ("On Office", ["premise", "office"]),
]
WORK_MODES = ["Remote", "Work From Home", "On Office", "Other"]

UNDETERMINED = "UnDetermined"

# A word character for tokens: a letter, digit or underscore of any script.
WORD_CHAR = r"[\p{L}\p{N}_]"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def keyword_rules(text, rules, default):
    """First matching rule wins; each rule is (label, substrings) on the
    lower-cased text. NULL text falls through to the default."""
    lowered = F.lower(_col(text))
    expr = None
    for label, keywords in rules:
        cond = None
        for k in keywords:
            hit = lowered.contains(F.lit(k))
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def classify_tweet_type(text, rules=None, default=OTHER) -> Column:
    """'Job Alert' when the text holds a job-alert keyword, else ``default``.

    ``rules=[]`` with ``default='Job Alert'`` reproduces the historical labelling
    where every post counted as a job alert."""
    if rules is None:
        rules = [(JOB_ALERT, JOB_ALERT_KEYWORDS)]
    return keyword_rules(text, rules, default)


def classify_work_location(text, rules=None, default=OTHER) -> Column:
    """Remote, Work From Home, On Office or Other, from ordered substring rules."""
    return keyword_rules(text, WORK_MODE_RULES if rules is None else rules, default)


def is_job_alert(tweet_type) -> Column:
    """Stored label equals 'job alert' after lower-casing (no trimming)."""
    return F.lower(_col(tweet_type)) == F.lit("job alert")


def location_or_default(location, default=UNDETERMINED) -> Column:
    """The place name, or ``default`` when it is NULL or empty."""
    c = _col(location)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(default)).otherwise(c)


def _marked_tokens(text, marker):
    pattern = rf"(?<!{WORD_CHAR}){marker}({WORD_CHAR}+)"
    return F.regexp_extract_all(_col(text), F.lit(pattern), 1)


def hashtags(text) -> Column:
    """Distinct lower-cased hashtags of a text: '#' at a token start followed by
    the longest run of letters, digits or underscores."""
    return F.array_distinct(F.transform(_marked_tokens(text, "#"), lambda t: F.lower(t)))


def mentions(text) -> Column:
    """Distinct lower-cased handles mentioned with '@' at a token start."""
    return F.array_distinct(F.transform(_marked_tokens(text, "@"), lambda t: F.lower(t)))


def names_topic(text, keyword) -> Column:
    """The keyword appears as a whole token, ignoring case (any script)."""
    pattern = rf"(?iu)(?<!{WORD_CHAR})\Q{keyword}\E(?!{WORD_CHAR})"
    return _col(text).rlike(pattern)
