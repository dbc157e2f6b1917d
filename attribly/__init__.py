"""attribly: monthly attribution of e-mail and SMS campaign revenue on Spark.

The package turns raw CRM send exports, web analytics hits, billing extracts,
exchange rates and legacy campaign history into one monthly report of message
funnel, web traffic and attributed, currency-converted revenue per campaign.

Layout:

* ``sources``   - declared schemas, readers and input validation.
* ``functions`` - reusable Column expressions (codes, labels, dates, rules).
* ``operators`` - DataFrame-in, DataFrame-out building blocks.
* ``plans``     - end-to-end jobs, the report plan and stored-table jobs.
* ``streaming`` - Structured Streaming versions of the incremental inputs.
"""

from attribly.config import ReportConfig

__all__ = ["ReportConfig"]
