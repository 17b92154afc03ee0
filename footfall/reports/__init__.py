"""Dashboards and analyses.

Most take ``daily``, with one row per district and day. Get it by applying ``aggregate_district_daily`` to the
stored district total mart, or directly from the inputs with ``build_district_daily``.
"""
