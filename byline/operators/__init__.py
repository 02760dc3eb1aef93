"""DataFrame operators of the editor analytics.

Most operators take ``keys``: the columns that identify independent runs (for
example ``export_id`` to score every monthly export on its own, or ``upload_id``
for uploaded files). Statistics are then computed per key value in the same
distributed job instead of looping over runs on the driver. An empty ``keys``
means one run over the whole table.
"""
