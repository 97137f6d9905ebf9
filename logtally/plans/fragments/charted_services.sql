('parcel-router', 'ledger-api', 'badge-store')
