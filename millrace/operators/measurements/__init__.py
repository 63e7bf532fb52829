"""Analysis of longitudinal clinical readings.

``measurement`` is the fact table, in which a redelivered entry is an exact duplicate with the same
``measurement_id``. ``concept`` is the lookup table of measurement types. ``mart`` is a separately
loaded, denormalized extract that includes concept names. NaN and infinite values count as missing.
"""
