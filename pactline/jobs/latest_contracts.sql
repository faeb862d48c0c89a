-- Each contract's newest snapshot.
SELECT DISTINCT ON (id) *
FROM sf_contract_cds_history
ORDER BY
    cds_history_insert_ts DESC, cds_insert_ts DESC, accountid DESC, name DESC, status DESC,
    sub_status DESC, startdate DESC, enddate DESC, date_of_cancellation DESC, createddate DESC,
    currencyisocode DESC, paymentmethod DESC, paymentterms DESC, mspbillingtype DESC,
    test_account DESC
