SELECT as_of, ticker, position,
    concat_ws(chr(10), '### ' || ticker, array_to_string(reason_lines, chr(10)),
        '- _metrics_: ' || array_to_string([metric[1] || '=' || metric[2] FOR metric IN metrics], ', '),
        array_to_string(['- 📰 ' || concat_ws(' — ', story[1], story[2]) FOR story IN stories], chr(10))) AS section
FROM digest_entries
