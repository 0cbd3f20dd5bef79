"""surveyframe: design-based survey analytics as composable Spark DataFrame jobs.

Subpackages:

* ``functions``  column expressions: missing-value rules, formatting, distributions
* ``sources``    table schemas and readers, delimited text, build-once tables
* ``operators``  estimators, cleaning, reshaping, contingency tables, panels
* ``plans``      the jobs built from them, one module per survey
* ``streaming``  incremental jobs over arriving interviews
"""

__version__ = "0.1.0"
