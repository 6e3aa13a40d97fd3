-- Distinct settlement items of the receivable, payable and advance reports,
-- per stamp (tenants sharing a stamp merged), for DuckDB.  Items are equal when all 27 fields are
-- equal: text ignoring case and trailing spaces, numbers by value.  The text
-- kept is the smallest spelling of the group.
WITH items AS (
    SELECT r.TenantId, r.CreateDate, unnest(json_extract(r.Data, '$[*]')) AS e
    FROM report_data r
    WHERE r.ReportId IN (10, 11, 12) AND json_valid(r.Data)
),
typed AS (
    SELECT TenantId, CreateDate,
           CASE WHEN length(json_extract_string(e, '$.TypRozrachunku')) <= 4000 THEN json_extract_string(e, '$.TypRozrachunku') END AS TypRozrachunku,
           CASE WHEN length(json_extract_string(e, '$.Numer')) <= 4000 THEN json_extract_string(e, '$.Numer') END AS Numer,
           CASE WHEN length(json_extract_string(e, '$.Symbol')) <= 4000 THEN json_extract_string(e, '$.Symbol') END AS Symbol,
           CASE WHEN length(json_extract_string(e, '$.Kontrahent')) <= 4000 THEN json_extract_string(e, '$.Kontrahent') END AS Kontrahent,
           CASE WHEN length(json_extract_string(e, '$.DataFaktury')) <= 4000 THEN json_extract_string(e, '$.DataFaktury') END AS DataFaktury,
           CASE WHEN length(json_extract_string(e, '$.DataEwidencji')) <= 4000 THEN json_extract_string(e, '$.DataEwidencji') END AS DataEwidencji,
           CASE WHEN length(json_extract_string(e, '$.TerminPlatnosci')) <= 4000 THEN json_extract_string(e, '$.TerminPlatnosci') END AS TerminPlatnosci,
           CAST(json_extract_string(e, '$.Zwloka') AS INTEGER) AS Zwloka,
           CAST(json_extract_string(e, '$.Pozostalo') AS INTEGER) AS Pozostalo,
           CASE WHEN length(json_extract_string(e, '$.DataRozliczenia')) <= 4000 THEN json_extract_string(e, '$.DataRozliczenia') END AS DataRozliczenia,
           CAST(json_extract_string(e, '$.KwotaFaktury') AS DECIMAL(18,2)) AS KwotaFaktury,
           CASE WHEN length(json_extract_string(e, '$.WalutaFaktury')) <= 4000 THEN json_extract_string(e, '$.WalutaFaktury') END AS WalutaFaktury,
           CAST(json_extract_string(e, '$.Naleznosc') AS DECIMAL(18,2)) AS Naleznosc,
           CAST(json_extract_string(e, '$.Zobowiazanie') AS DECIMAL(18,2)) AS Zobowiazanie,
           CAST(json_extract_string(e, '$.Saldo') AS DECIMAL(18,2)) AS Saldo,
           CASE WHEN length(json_extract_string(e, '$.SaldoWaluta')) <= 4000 THEN json_extract_string(e, '$.SaldoWaluta') END AS SaldoWaluta,
           CAST(json_extract_string(e, '$.KwotaRozliczona') AS DECIMAL(18,2)) AS KwotaRozliczona,
           CASE WHEN length(json_extract_string(e, '$.KwotaRozliczonaWaluta')) <= 4000 THEN json_extract_string(e, '$.KwotaRozliczonaWaluta') END AS KwotaRozliczonaWaluta,
           CAST(json_extract_string(e, '$.DoRozliczenia') AS DECIMAL(18,2)) AS DoRozliczenia,
           CASE WHEN length(json_extract_string(e, '$.DoRozliczeniaWaluta')) <= 4000 THEN json_extract_string(e, '$.DoRozliczeniaWaluta') END AS DoRozliczeniaWaluta,
           CAST(json_extract_string(e, '$.DoRozliczeniaPLN') AS DECIMAL(18,2)) AS DoRozliczeniaPLN,
           CASE WHEN length(json_extract_string(e, '$.Opis')) <= 4000 THEN json_extract_string(e, '$.Opis') END AS Opis,
           CASE WHEN length(json_extract_string(e, '$.ZaplataZa')) <= 4000 THEN json_extract_string(e, '$.ZaplataZa') END AS ZaplataZa,
           CAST(json_extract_string(e, '$.SaldoRozrachunku') AS DECIMAL(18,2)) AS SaldoRozrachunku,
           CAST(json_extract_string(e, '$.SaldoKonta') AS DECIMAL(18,2)) AS SaldoKonta,
           CAST(json_extract_string(e, '$.Difference') AS DECIMAL(18,2)) AS Difference,
           CAST(json_extract_string(e, '$.Id') AS INTEGER) AS Id
    FROM items
)
SELECT CreateDate,
       min(TypRozrachunku) AS TypRozrachunku, min(Numer) AS Numer, min(Symbol) AS Symbol,
       min(Kontrahent) AS Kontrahent, min(DataFaktury) AS DataFaktury,
       min(DataEwidencji) AS DataEwidencji, min(TerminPlatnosci) AS TerminPlatnosci,
       Zwloka, Pozostalo, min(DataRozliczenia) AS DataRozliczenia, KwotaFaktury,
       min(WalutaFaktury) AS WalutaFaktury, Naleznosc, Zobowiazanie, Saldo,
       min(SaldoWaluta) AS SaldoWaluta, KwotaRozliczona,
       min(KwotaRozliczonaWaluta) AS KwotaRozliczonaWaluta, DoRozliczenia,
       min(DoRozliczeniaWaluta) AS DoRozliczeniaWaluta, DoRozliczeniaPLN, min(Opis) AS Opis,
       min(ZaplataZa) AS ZaplataZa, SaldoRozrachunku, SaldoKonta, Difference, Id
FROM typed
GROUP BY CreateDate,
         lower(rtrim(TypRozrachunku, ' ')), lower(rtrim(Numer, ' ')), lower(rtrim(Symbol, ' ')),
         lower(rtrim(Kontrahent, ' ')), lower(rtrim(DataFaktury, ' ')),
         lower(rtrim(DataEwidencji, ' ')), lower(rtrim(TerminPlatnosci, ' ')), Zwloka, Pozostalo,
         lower(rtrim(DataRozliczenia, ' ')), KwotaFaktury, lower(rtrim(WalutaFaktury, ' ')),
         Naleznosc, Zobowiazanie, Saldo, lower(rtrim(SaldoWaluta, ' ')), KwotaRozliczona,
         lower(rtrim(KwotaRozliczonaWaluta, ' ')), DoRozliczenia,
         lower(rtrim(DoRozliczeniaWaluta, ' ')), DoRozliczeniaPLN, lower(rtrim(Opis, ' ')),
         lower(rtrim(ZaplataZa, ' ')), SaldoRozrachunku, SaldoKonta, Difference, Id
