"""DataFrame operators of the campaign report.

Every operator takes DataFrames (and a :class:`~attribly.config.ReportConfig`
where the cutover or FX year matters) and returns a DataFrame; none triggers a
Spark action except where noted, so Catalyst optimises the composed plan as a
whole.
"""
