-- Partners whose last activated contract runs out within 90 days.
-- uses: typed_contracts
WITH last_contracts AS (
    FROM typed_contracts
    WHERE status = 'Activated'
    WINDOW account AS (PARTITION BY accountid)
    QUALIFY end_date = max(end_date) OVER account AND bool_and(end_text IS NOT NULL) OVER account
),
cover AS (SELECT accountid, end_date, count(*) AS contract_count FROM last_contracts GROUP BY ALL)
SELECT
    account.id AS account_id,
    account.name AS account_name,
    owner.name AS owner_name,
    end_date AS cover_ends,
    end_date - DATE '2021-05-12' AS days_left,
    contract_count,
    (
        SELECT count(*)
        FROM sf_opportunity_cds AS deal
        WHERE deal.accountid = account.id
          AND type = 'Renewal'
          AND stagename IN ('Prospecting', 'Qualification', 'Proposal', 'Negotiation')
    ) AS open_renewals
FROM cover
JOIN sf_account_cds AS account ON account.id = cover.accountid
LEFT JOIN sf_user_cds AS owner ON owner.id = account.ownerid
WHERE partner_type = 'MSP' AND test_account IS NOT TRUE AND days_left BETWEEN 0 AND 90
