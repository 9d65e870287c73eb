"""DataFrame-to-DataFrame steps of the reports.

``cleanse`` prepares activity, ``usage`` counts events per company, ``weeks``
builds company-relative user-week series, ``companies`` sizes companies,
``engagement`` scores users and ``history`` continues stored reports.
"""
