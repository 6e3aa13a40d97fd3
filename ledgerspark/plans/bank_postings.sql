-- Purchase-register import rows of every bank statement, for DuckDB.
-- Written in plain form (left joins from the statements, UNION ALL of the two
-- routes) as an independent check of the Spark pipeline.  Money is carried in
-- integer cents (HUGEINT) and every rounding is half away from zero:
--   share  = position / statement total, to 20 decimals
--   r(x)   = x * share to 6 decimals, then to 2
--   VAT    = gross * p / (1 + p) to 8 decimals, then to 2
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
           ca.Number AS CostAccount, dfa.Number AS DeferredAccount,
           cc.EnovaId AS CostCenterEnovaId, co.EnovaId AS CountryEnovaId,
           cu.EnovaId AS CustomerEnovaId, et.Name AS ExpenditureType, vr.Name AS VatRate,
           ve.Name AS VehiclePlate, vt.Name AS VehicleType, cr.Number AS CreditorNumber
    FROM pairs p
    LEFT JOIN ledger_codes ca ON ca.Dimension = 'CostAccounts' AND p.CostAccountId = ca.Id
    LEFT JOIN ledger_codes cc ON cc.Dimension = 'CostCenters' AND p.CostCenterId = cc.Id
    LEFT JOIN ledger_codes ct ON ct.Dimension = 'CostTypes' AND p.CostTypeId = ct.Id
    LEFT JOIN ledger_codes co ON co.Dimension = 'Countries' AND p.CountryId = co.Id
    LEFT JOIN ledger_codes dfa ON dfa.Dimension = 'DeferredAccounts' AND p.DeferredAccountId = dfa.Id
    LEFT JOIN ledger_codes et ON et.Dimension = 'ExpenditureTypes' AND p.ExpenditureTypeId = et.Id
    LEFT JOIN ledger_codes pr ON pr.Dimension = 'Projects' AND p.ProjectId = pr.Id
    LEFT JOIN ledger_codes cu ON cu.Dimension = 'Customers' AND p.CustomerId = cu.Id
    LEFT JOIN ledger_codes vr ON vr.Dimension = 'VatRates' AND p.VatRateId = vr.Id
    LEFT JOIN ledger_codes ve ON ve.Dimension = 'Vehicles' AND p.VehicleId = ve.Id
    LEFT JOIN ledger_codes vt ON vt.Dimension = 'VehicleTypes' AND p.VehicleTypeId = vt.Id
    LEFT JOIN ledger_codes cr ON cr.Dimension = 'Creditors' AND p.CreditorId = cr.Id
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
),
routed AS (
    SELECT *, DeferredAccount AS RoutedAccount FROM texts WHERE DeferredAccount IS NOT NULL
    UNION ALL
    SELECT *, CostAccount AS RoutedAccount FROM texts WHERE DeferredAccount IS NULL OR is_private_route
),
keyed AS (
    SELECT *,
           concat(coalesce(left(NumerDokumentu, 26), ''), ' ', CAST(BankStatementDetailId AS VARCHAR)) AS NumerDodatkowy,
           (is_private_vat OR VatRate IS NULL) AS vat_masked
    FROM routed
)
SELECT
    'ZakupEwidencja' AS Class,
    NumerDokumentu,
    NumerDodatkowy,
    DataDokumentu,
    PaymentDate AS DataEwidencji,
    PaymentDate AS DataWplywu,
    DataDokumentu AS DataOperacji,
    CASE WHEN vat_masked THEN NULL ELSE VatDate END AS WorkersEwidencjaVATNagEwidencjiVATDataZaewidencjonowania,
    PodmiotClass,
    PodmiotKod,
    CASE WHEN is_business THEN AccountNumber END AS FeaturesPracownik,
    Opis,
    CASE WHEN PlatnosciOpis IS NOT NULL THEN CASE WHEN book_c > 0 THEN 'Zobowiazanie' ELSE 'Naleznosc' END END AS PlatnosciClass,
    CASE WHEN PlatnosciOpis IS NOT NULL THEN 'Przelew' END AS PlatnosciSposobZaplatyNazwa,
    CASE WHEN PlatnosciOpis IS NOT NULL THEN DataDokumentu END AS PlatnosciTermin,
    CASE WHEN lower(rtrim(pay_cur, ' ')) = 'pln' THEN CAST(CAST(abs(pay_c) / 100.0 AS DECIMAL(18,2)) AS VARCHAR)
         WHEN pay_cur IS NULL THEN NULL
         ELSE concat(replace(CAST(CAST(abs(pay_c) / 100.0 AS DECIMAL(18,2)) AS VARCHAR), '.', ','), pay_cur) END AS PlatnosciKwota,
    replace(CAST(CAST(abs(book_c) / 100.0 AS DECIMAL(18,2)) AS VARCHAR), '.', ',') AS PlatnosciKwotaKsiegi,
    coalesce(ExchangeRate,
             CAST((((2 * ((2 * abs(book_c) * CAST('100000000000000000000' AS HUGEINT) + abs(pay_c)) // (2 * abs(pay_c)))
                     + CAST('10000000000000000' AS HUGEINT)) // CAST('20000000000000000' AS HUGEINT)) / 10000.0) AS DECIMAL(18,4))) AS PlatnosciKurs,
    PlatnosciOpis,
    CASE WHEN vat_masked THEN NULL WHEN net_c IS NOT NULL THEN 'ElemEwidencjiVATZakup' END AS NagEwidencjiVATElementyClass,
    CASE WHEN vat_masked THEN NULL ELSE VatRate END AS NagEwidencjiVATElementyDefinicjaStawkiKod,
    CASE WHEN vat_masked THEN NULL ELSE CAST(net_c / 100.0 AS DECIMAL(18,2)) END AS NagEwidencjiVATElementyNetto,
    CASE WHEN vat_masked THEN NULL ELSE CAST(vat_c / 100.0 AS DECIMAL(18,2)) END AS NagEwidencjiVATElementyVAT,
    CASE WHEN vat_masked THEN NULL WHEN net_c IS NOT NULL THEN 'Usługi' END AS NagEwidencjiVATElementyRodzaj,
    CASE WHEN vat_masked THEN NULL WHEN net_c IS NOT NULL THEN 'Tak' END AS NagEwidencjiVATElementyOdliczenia,
    'ElementOpisuEwidencji' AS OpisAnalitycznyClass,
    CASE WHEN net_c > 0 THEN 'wn' ELSE 'ma' END AS OpisAnalitycznyWymiar,
    CASE WHEN is_business THEN RoutedAccount ELSE '100-01' END AS OpisAnalitycznySymbol,
    CAST(abs(net_c) / 100.0 AS DECIMAL(18,2)) AS OpisAnalitycznyKwota,
    CAST(abs(net_c) / 100.0 AS DECIMAL(18,2)) AS OpisAnalitycznyKwotaDodatkowa,
    Opis AS OpisAnalitycznyOpis,
    CostCenterEnovaId AS OpisAnalitycznyFeaturesMPKID,
    ProjectName AS OpisAnalitycznyFeaturesProject,
    CountryEnovaId AS OpisAnalitycznyFeaturesKrajID,
    CustomerEnovaId AS OpisAnalitycznyFeaturesKlientID,
    Comment AS OpisAnalitycznyFeaturesDescription,
    CASE WHEN coalesce(IsReinvoiced, false) THEN 'true' ELSE 'false' END AS OpisAnalitycznyFeaturesRefaktura,
    CASE WHEN lower(rtrim(VehicleType, ' ')) = 'brak wyboru' THEN NULL ELSE VehicleType END AS OpisAnalitycznyFeaturesSamochodTyp,
    coalesce(VehiclePlateNumber, VehiclePlate) AS OpisAnalitycznyFeaturesSamochodNrRej,
    NumberOfPeople AS OpisAnalitycznyFeaturesLiczbaosob,
    BankStatementDetailId,
    concat(NumerDokumentu, NumerDodatkowy, PodmiotKod,
           CAST(datediff('day', DATE '1900-01-01', CAST(DataDokumentu AS DATE))
                + CASE WHEN hour(DataDokumentu) >= 12 THEN 1 ELSE 0 END AS VARCHAR)) AS Klucz
FROM keyed
ORDER BY BankStatementDetailId, DataDokumentu
