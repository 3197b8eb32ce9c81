SELECT category_code FROM merchants WHERE upper(name) = 'ZURBEKO'
