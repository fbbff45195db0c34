"""panelframe: panel-data analytics on Spark.

A panel is a table with one row per entity and day, such as government policy
measures and health outcomes per country (or region) and date.  The library
cleans and profiles such tables, fills gaps, correlates measures, rolls them up
by day, month and entity, derives rates, bins and lags, keeps the latest version
of revised records (batch and streaming), reshapes stored model scores and
trains regression and classification models with MLlib.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans, prunes and pushes down the work.
"""

from panelframe.spec import PanelSpec, DEFAULT_SPEC

__all__ = ["PanelSpec", "DEFAULT_SPEC"]
