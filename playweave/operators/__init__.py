"""DataFrame-to-DataFrame transformations.

Operators share these column names: ``user_id``, ``item_id`` (an integer or string track or song
id), ``vector``, and, for ranked lists, ``rank`` and ``score``. A ``key`` parameter names the column
that lists are grouped by, such as a user id or request id.
"""
