"""Analyses supporting the study design, implemented as DataFrame transformations.

``reviews`` arguments are raw reviews from the readers in ``launchlens.sources``, with NaN ratings converted to null.
Rows are not deduplicated.
"""
