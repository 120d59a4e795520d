"""Traffic, track and delay analytics, implemented as DataFrame transformations.

By convention, a `flights` argument holds processed states, `raw` holds uncleaned states, and
`legs` holds the latest revision of each flight leg.
"""
