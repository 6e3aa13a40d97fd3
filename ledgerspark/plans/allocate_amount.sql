-- Payment amount and currency of each statement pair, split pro rata, for DuckDB.
-- Same plain-form chain as bank_postings.sql: left joins from the statements,
-- money in integer cents, every rounding half away from zero.
WITH totals AS (
    SELECT BankStatementDetailId AS sid, SUM(PositionAmount) AS DocumentAmount
    FROM dimensions_controlling
    WHERE BankStatementDetailId IS NOT NULL
    GROUP BY BankStatementDetailId
),
positions AS (
    SELECT dc.BankStatementDetailId AS sid, dc.CostAccountId, dc.DeferredAccountId,
           dc.PositionAmount, t.DocumentAmount,
           CAST(dc.PositionAmount * 100 AS HUGEINT) AS p_c,
           CAST(t.DocumentAmount * 100 AS HUGEINT) AS t_c
    FROM dimensions_controlling dc
    LEFT JOIN totals t ON dc.BankStatementDetailId = t.sid
),
shares AS (
    SELECT *,
           CASE WHEN p_c IS NULL OR t_c IS NULL THEN NULL
                ELSE sign(p_c) * sign(t_c)
                     * ((2 * abs(p_c) * CAST('100000000000000000000' AS HUGEINT) + abs(t_c))
                        // (2 * abs(t_c)))
           END AS share20
    FROM positions
),
pairs AS (
    SELECT b.BankStatementDetailId, b.EnovaId, b.PaymentDate, b.Description, b.AccountNumber,
           b.Amount, b.OriginalCurrencyAmount, b.OriginalCurrency,
           k.ExpenditureTypeId, k.CostTypeId, k.CostCenterId, k.ProjectId, k.CustomerId,
           k.CountryId, k.NumberOfPeople, k.VehicleTypeId, k.VehicleId, k.VehiclePlateNumber,
           k.ProjectName, k.Comment, k.IsReinvoiced, k.NumberOfDocument,
           s.CostAccountId, s.DeferredAccountId, s.PositionAmount, s.DocumentAmount, s.share20,
           a.VatRateId, a.CreditorId, a.PostingDescription, a.DocumentNumber,
           a.VatDate AS AccountantVatDate, a.InvoiceIssueDate, a.AmountInOriginalCurrency,
           a.OriginalCurrency AS AccountantCurrency, a.AmountInPln, a.ExchangeRate
    FROM bank_statement_details b
    LEFT JOIN dimensions_key_account k ON b.EnovaId = k.EnovaId
    LEFT JOIN shares s ON b.BankStatementDetailId = s.sid
    LEFT JOIN dimensions_accountant a ON b.BankStatementDetailId = a.BankStatementDetailId
),
coded AS (
    SELECT p.*,
           CAST(NULL AS VARCHAR) AS CostAccount, CAST(NULL AS VARCHAR) AS DeferredAccount,
           CAST(NULL AS BIGINT) AS CostCenterEnovaId, CAST(NULL AS BIGINT) AS CountryEnovaId,
           CAST(NULL AS BIGINT) AS CustomerEnovaId, CAST(NULL AS VARCHAR) AS ExpenditureType,
           CAST(NULL AS VARCHAR) AS VatRate, CAST(NULL AS VARCHAR) AS VehiclePlate,
           CAST(NULL AS VARCHAR) AS VehicleType, CAST(NULL AS VARCHAR) AS CreditorNumber,
           CAST(NULL AS BIGINT) AS ProjectCodeId
    FROM pairs p
),
bases AS (
    SELECT *,
           lower(rtrim(ExpenditureType, ' ')) AS et_key,
           CAST(AmountInOriginalCurrency * 100 AS HUGEINT) AS da_orig_c,
           CAST(OriginalCurrencyAmount * 100 AS HUGEINT) AS st_orig_c,
           CAST(AmountInPln * 100 AS HUGEINT) AS da_pln_c,
           CAST(Amount * 100 AS HUGEINT) AS st_amount_c,
           CAST(coalesce(AmountInOriginalCurrency, OriginalCurrencyAmount) * 100 AS HUGEINT) AS fallback_c,
           CAST(coalesce(AmountInPln, DocumentAmount, Amount) * 100 AS HUGEINT) AS gross_base_c,
           coalesce(AccountantCurrency, OriginalCurrency) AS cur
    FROM coded
),
micro AS (
    -- x * share in millionths, rounded half away from zero (NULL share: whole amount)
    SELECT *,
           sign(da_orig_c * share20) * ((2 * abs(da_orig_c * share20) + CAST('10000000000000000' AS HUGEINT)) // CAST('20000000000000000' AS HUGEINT)) AS m_da_orig,
           sign(st_orig_c * share20) * ((2 * abs(st_orig_c * share20) + CAST('10000000000000000' AS HUGEINT)) // CAST('20000000000000000' AS HUGEINT)) AS m_st_orig,
           sign(da_pln_c * share20) * ((2 * abs(da_pln_c * share20) + CAST('10000000000000000' AS HUGEINT)) // CAST('20000000000000000' AS HUGEINT)) AS m_da_pln,
           sign(st_amount_c * share20) * ((2 * abs(st_amount_c * share20) + CAST('10000000000000000' AS HUGEINT)) // CAST('20000000000000000' AS HUGEINT)) AS m_st_amount,
           sign(fallback_c * share20) * ((2 * abs(fallback_c * share20) + CAST('10000000000000000' AS HUGEINT)) // CAST('20000000000000000' AS HUGEINT)) AS m_fallback,
           sign(gross_base_c * share20) * ((2 * abs(gross_base_c * share20) + CAST('10000000000000000' AS HUGEINT)) // CAST('20000000000000000' AS HUGEINT)) AS m_gross
    FROM bases
),
cents AS (
    SELECT *,
           CASE WHEN share20 IS NULL THEN da_orig_c ELSE sign(m_da_orig) * ((2 * abs(m_da_orig) + 10000) // 20000) END AS r_da_orig,
           CASE WHEN share20 IS NULL THEN st_orig_c ELSE sign(m_st_orig) * ((2 * abs(m_st_orig) + 10000) // 20000) END AS r_st_orig,
           CASE WHEN share20 IS NULL THEN da_pln_c ELSE sign(m_da_pln) * ((2 * abs(m_da_pln) + 10000) // 20000) END AS r_da_pln,
           CASE WHEN share20 IS NULL THEN st_amount_c ELSE sign(m_st_amount) * ((2 * abs(m_st_amount) + 10000) // 20000) END AS r_st_amount,
           CASE WHEN share20 IS NULL THEN fallback_c ELSE sign(m_fallback) * ((2 * abs(m_fallback) + 10000) // 20000) END AS r_fallback,
           CASE WHEN share20 IS NULL THEN gross_base_c ELSE sign(m_gross) * ((2 * abs(m_gross) + 10000) // 20000) END AS gross_c
    FROM micro
),
valued AS (
    SELECT *,
           CASE WHEN AmountInOriginalCurrency IS NOT NULL THEN r_da_orig ELSE r_st_orig END AS pay_c,
           CASE WHEN AmountInOriginalCurrency IS NOT NULL THEN AccountantCurrency ELSE OriginalCurrency END AS pay_cur,
           CASE WHEN lower(rtrim(cur, ' ')) <> 'pln' AND AmountInPln IS NOT NULL THEN r_da_pln
                WHEN lower(rtrim(cur, ' ')) <> 'pln' AND Amount IS NOT NULL THEN r_st_amount
                ELSE r_fallback END AS book_c,
           CASE lower(rtrim(VatRate, ' ')) WHEN '23%' THEN 23 WHEN '8%' THEN 8 WHEN '5%' THEN 5 END AS vat_pct
    FROM cents
),
vat AS (
    SELECT *,
           CASE WHEN vat_pct IS NULL THEN 0
                ELSE sign(gross_c) * ((2 * abs(gross_c) * vat_pct * 1000000 + (100 + vat_pct)) // (2 * (100 + vat_pct)))
           END AS vat_e8
    FROM valued
),
pair_rows AS (
    SELECT *,
           CASE WHEN vat_pct IS NULL THEN 0
                ELSE sign(vat_e8) * ((2 * abs(vat_e8) + 1000000) // 2000000) END AS vat_c,
           CASE WHEN length(rtrim(Description, ' ')) > 60 THEN left(Description, 60) ELSE Description END AS PlatnosciOpis,
           coalesce(InvoiceIssueDate, PaymentDate) AS DataDokumentu,
           coalesce(AccountantVatDate, PaymentDate) AS VatDate,
           CASE WHEN coalesce(rtrim(DocumentNumber, ' '), '') <> '' THEN DocumentNumber ELSE NumberOfDocument END AS NumerDokumentu,
           coalesce(et_key = 'sluzbowy', false) AS is_business,
           coalesce(et_key = 'prywatny', false) AS is_private_vat,
           coalesce(et_key = 'prywatne', false) AS is_private_route
    FROM vat
),
texts AS (
    SELECT *,
           book_c - vat_c AS net_c,
           left(coalesce(CASE WHEN coalesce(rtrim(PostingDescription, ' '), '') <> '' THEN PostingDescription
                              WHEN coalesce(rtrim(Comment, ' '), '') <> '' THEN Comment
                              ELSE PlatnosciOpis END, Comment), 80) AS Opis,
           CASE WHEN CreditorNumber IS NOT NULL AND is_business THEN 'Kontrahent' ELSE 'Pracownik' END AS PodmiotClass,
           CASE WHEN CreditorNumber IS NOT NULL AND is_business THEN CreditorNumber ELSE AccountNumber END AS PodmiotKod
    FROM pair_rows
)
SELECT BankStatementDetailId, PositionAmount, CAST(pay_c / 100.0 AS DECIMAL(18,2)) AS PlatnosciKwotaAmount, pay_cur AS PlatnosciKwotaWaluta
FROM texts
