SELECT fields[list_position(names, 'companynumber')] AS companynumber,
       fields[list_position(names, 'companyname')] AS companyname,
       fields[list_position(names, 'companystatus')] AS companystatus,
       fields[list_position(names, 'companycategory')] AS companycategory,
       fields[list_position(names, 'regaddress_addressline1')] AS regaddress_addressline1,
       fields[list_position(names, 'regaddress_posttown')] AS regaddress_posttown,
       fields[list_position(names, 'regaddress_postcode')] AS regaddress_postcode,
       fields[list_position(names, 'incorporationdate')] AS incorporationdate,
       fields[list_position(names, 'accounts_nextduedate')] AS accounts_nextduedate,
       fields[list_position(names, 'confstmtnextduedate')] AS confstmtnextduedate,
       fields[list_position(names, 'siccode_sictext_1')] AS siccode_sictext_1
FROM register_records
WHERE reason IS NULL
