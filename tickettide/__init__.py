"""tickettide: Spark DataFrame jobs for preparing, auditing, splitting, classifying and
serving labelled support-ticket text at scale.

Every public function takes and returns DataFrames (or writes a result folder) so that
Catalyst plans the whole job; only bounded results such as label lists, vocabularies,
coefficients and reports ever reach the Spark driver.
"""

__version__ = "0.1.0"
