"""Jobs that track the placement of orgs (tenants) on pkcs (physical clusters).

Each record in the ``orgs`` topic has an org as its key and that org's pkc as its value. A null
value is a tombstone, meaning that the org has been removed.
"""
